"""Text corpus preprocessing for language model training.

Each operator has its own module and takes DataFrames, usually with ``doc_id`` and ``text``:

- ``decontamination``: detect and remove benchmark text using suffix arrays.
- ``near_duplicates``: cluster near-duplicates using tensored MinHash banding.
- ``language``: identify languages with naive Bayes over character n-grams.
- ``quality_rules``: assess quality with heuristic rules and calibrated logistic regression.
- ``pseudonyms``: replace PII with keyed, format-preserving pseudonyms.
- ``licenses``: detect license notices with an exact containment join.
- ``repeated_passages``: remove passages that occur more than once.
- ``main_text``: extract the main content of a web page with a conditional random field.
- ``mixing``: upsample and downsample documents to match target source weights.
- ``quality_vote``: score quality by a nearest-neighbor vote over labelled documents.

Nothing else in the library imports this package.
"""
