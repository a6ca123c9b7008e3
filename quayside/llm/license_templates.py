"""License notice templates and the word-level automata they compile to.

A template is the text of a notice with three kinds of markup:

``[words]``
    an optional group, which may contain nested markup.
``{these words|those}``
    a group of alternatives.
``<holder:12>``
    a placeholder matching one to twelve arbitrary words. Its name is for documentation only.

All other words are required. Matching ignores case, punctuation and line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from quayside.llm.blocks import ALPHANUMERIC_TRANSLATION, TextBlock

_MARKUP_PATTERN = re.compile(r"(<[^<>]*>|[\[\]{|}<>])")
_PLACEHOLDER_PATTERN = re.compile(r"<[\w ]+:([1-9]\d*)>")
_ANY_WORD = -1


@dataclass(frozen=True)
class Template:
    label: str
    markup: str


# Short phrases that identify a license wherever they appear.
KEY_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

_GRANT_PHRASE = "{licensed|licenced|released|distributed|published|available} under [the terms of] [the|a]"
_GNU = (
    "{"
    + _GRANT_PHRASE
    + "|you can redistribute it and/or modify it under the terms of the} GNU"
)
_GPL = f"{_GNU} General Public License [as published by the Free Software Foundation] [either]"
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: [<number:1>] Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. [<number:1>] Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)

# Standard text of common licenses and their usual notices.
NOTICES = (
    Template("mit", _GRANT_PHRASE + " MIT {license|licence}"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of <work:12> to deal in the "
        "<work:2> without restriction [including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies]",
    ),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "apache-2",
        _GRANT_PHRASE + " Apache [Software] [License|Licence] {Version 2|v2|2} [.0]",
    ),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd-2-clause", _BSD_TERMS + " This software is provided"),
    Template("bsd-2-clause", "SPDX-License-Identifier: BSD-2-Clause"),
    Template(
        "bsd-3-clause",
        _BSD_TERMS
        + " [<number:1>] Neither the {name|names} of <holder:12> nor the names of <whose:4> contributors "
        "may be used to endorse or promote products derived from this software",
    ),
    Template("bsd-3-clause", "SPDX-License-Identifier: BSD-3-Clause"),
    Template("gpl-2", _GPL + " {version 2|v2}"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", _GPL + " {version 3|v3}"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("lgpl", _GNU + " {Lesser|Library} General Public License"),
    Template("agpl", _GNU + " Affero General Public License"),
    Template(
        "mpl-2", "subject to the terms of the Mozilla Public License, {v.|version} 2.0"
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and [/or] distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    Template(
        "cc-by", _GRANT_PHRASE + " {CC BY|Creative Commons Attribution} {2|3|4|License}"
    ),
    Template(
        "cc-by-sa",
        _GRANT_PHRASE
        + " {CC BY-SA|Creative Commons Attribution-{ShareAlike|Share Alike}}",
    ),
    Template(
        "cc-by-nc",
        _GRANT_PHRASE
        + " {CC BY-NC|Creative Commons Attribution-{NonCommercial|Non-Commercial}}",
    ),
    Template("cc0", _GRANT_PHRASE + " {CC0|Creative Commons Zero}"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(
        "all-rights-reserved",
        "[Copyright {(c)|©} <year and holder:12>] All rights reserved",
    ),
)


class Automaton:
    """An acyclic nondeterministic finite automaton (NFA) over word hashes. State 0 is the start state."""

    def __init__(self, markup: str) -> None:
        self._steps: list[list[tuple[int, int]]] = [[]]
        self._skips: list[list[int]] = [[]]
        self._accepting, unexpected_token = self._compile(
            iter(_MARKUP_PATTERN.split(markup)), 0
        )
        if unexpected_token:
            raise ValueError(
                f"Unexpected {unexpected_token!r} in the template {markup!r}"
            )
        self._reach = self._closures()
        self.openings = self._openings(markup)
        self.max_words = len(self._steps)
        self.most_literals = self._most_literals()

    def longest_match(self, words: Sequence[int]) -> tuple[int, int] | None:
        """Return the length and literal word count of the longest accepted prefix of ``words``, or ``None``."""
        active_states = dict.fromkeys(self._reach[0], 0)
        match = None
        for length, word in enumerate(words, 1):
            next_states: dict[int, int] = {}
            for state, n_literals in active_states.items():
                for expected, target in self._steps[state]:
                    if expected in (word, _ANY_WORD):
                        for reachable in self._reach[target]:
                            next_states[reachable] = max(
                                next_states.get(reachable, 0),
                                n_literals + (expected == word),
                            )
            if not (active_states := next_states):
                break
            if self._accepting in active_states:
                match = length, active_states[self._accepting]
        return match

    def _compile(self, tokens: Iterator[str], state: int) -> tuple[int, str]:
        """Compile ``tokens`` up to the end of the current group and return the last state and closing delimiter."""
        for token in tokens:
            if token in ("]", "|", "}", ">"):
                return state, token
            if token in ("[", "{"):
                end_states = [state] if token == "[" else []
                delimiter = "|"
                while delimiter == "|":
                    end_state, delimiter = self._compile(tokens, state)
                    end_states.append(end_state)
                if token + delimiter not in ("[]", "{}"):
                    return state, token
                state = self._join(end_states)
            elif placeholder := _PLACEHOLDER_PATTERN.fullmatch(token):
                state = self._join(
                    [
                        state := self._step(state, _ANY_WORD)
                        for _ in range(int(placeholder[1]))
                    ]
                )
            elif token.startswith("<"):
                return state, token
            else:
                for word in (
                    TextBlock([token.encode()])
                    .words(ALPHANUMERIC_TRANSLATION)
                    .hashes.tolist()
                ):
                    state = self._step(state, word)
        return state, ""

    def _new_state(self) -> int:
        self._steps.append([])
        self._skips.append([])
        return len(self._steps) - 1

    def _step(self, state: int, word: int) -> int:
        target = self._new_state()
        self._steps[state].append((word, target))
        return target

    def _join(self, states: list[int]) -> int:
        target = self._new_state()
        for state in states:
            self._skips[state].append(target)
        return target

    def _closures(self) -> list[set[int]]:
        """Compute the epsilon closure of each state. All transitions lead to higher-numbered states."""
        closures: list[set[int]] = [set() for _ in self._steps]
        for state in reversed(range(len(closures))):
            closures[state] = {state}.union(
                *(closures[target] for target in self._skips[state])
            )
        return closures

    def _openings(self, markup: str) -> set[tuple[int, int]]:
        """Return every word bigram that can start a match."""

        def get_transitions(state: int) -> list[tuple[int, int]]:
            transitions = [
                transition
                for reachable in self._reach[state]
                for transition in self._steps[reachable]
            ]
            if self._accepting in self._reach[state] or any(
                word == _ANY_WORD for word, _ in transitions
            ):
                raise ValueError(
                    f"Every wording of the template {markup!r} must begin with two fixed words"
                )
            return transitions

        return {
            (first, second)
            for first, state in get_transitions(0)
            for second, _ in get_transitions(state)
        }

    def _most_literals(self) -> int:
        max_literals = [0] * len(self._steps)
        for state, (transitions, epsilon_targets) in enumerate(
            zip(self._steps, self._skips, strict=True)
        ):
            for word, target in [
                *transitions,
                *((_ANY_WORD, target) for target in epsilon_targets),
            ]:
                max_literals[target] = max(
                    max_literals[target], max_literals[state] + (word != _ANY_WORD)
                )
        return max_literals[self._accepting]
