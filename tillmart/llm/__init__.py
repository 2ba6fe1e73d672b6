"""Text corpus preprocessing for language model training.

``language_id``      language identification per text, and per span in multilingual texts
``near_duplicates``  near-duplicate document grouping by word shingles
``decontamination``  detection of verbatim passages from benchmark items
``pii``              PII detection and masking
``licenses``         licence notice detection
``quality``          model-based quality scoring
``language_model``   text probability under a trigram model of the corpus
``winnowing``        fingerprinting to detect shared passages
``token_counts``     token counts per text
``packing``          packing tokens into fixed-capacity training sequences
``queries``          jobs that run each of the above on a directory of tables

Unless documented otherwise, an operator adds one struct column to its input, replacing any column
of the same name and preserving all others. Each input row, including duplicates, produces one
output row, so empty input produces empty output. Null text is treated as empty, invalid UTF-8 is
treated as U+FFFD, and long texts are never truncated. Text offsets are 0-based code point indices,
and spans are end-exclusive.

Nothing else in the library imports this package.
"""
