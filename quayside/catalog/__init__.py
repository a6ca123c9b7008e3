"""Source column metadata: names, types, schema drift, profiles and sensitivity tags."""
