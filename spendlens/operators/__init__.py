"""Relational operators over transaction tables: periods, signatures, reports, awards,
versions, validation, profiling and positional folds."""
