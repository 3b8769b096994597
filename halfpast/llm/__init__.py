"""Operators that turn a raw text corpus into training data for language models.

All operators follow three conventions. Null text is treated as empty. Operators that add columns
preserve every input row, including duplicates, and overwrite input columns of the same name. Models
are fitted on samples of configurable size, then applied to the full text of every row.
"""
