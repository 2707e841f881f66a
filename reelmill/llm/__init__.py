"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and packing.

Nothing else in the library imports this package. It provides two kinds of operators:

- Row-wise operators add columns to their input. Other columns pass through, an existing column with the same name
  as an output column is replaced, and duplicate rows each get a result.
- Cross-row operators read only the columns they specify and return a table keyed by id.
"""
