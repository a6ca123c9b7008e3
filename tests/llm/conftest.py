from __future__ import annotations

import pytest

from quayside.llm import decontamination
from quayside.llm.latent import LatentSpace, fit_latent_space


@pytest.fixture
def latent_spaces(monkeypatch: pytest.MonkeyPatch) -> list[LatentSpace]:
    """Capture the latent spaces fitted by leak detection during a test."""
    spaces: list[LatentSpace] = []

    def fit_and_record(*args) -> LatentSpace:
        spaces.append(fit_latent_space(*args))
        return spaces[-1]

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_and_record)
    return spaces
