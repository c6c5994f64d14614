"""Composition of the operators: the study, the two releases and ready-to-run jobs."""
