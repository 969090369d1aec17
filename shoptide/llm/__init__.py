"""Text corpus preprocessing for language model training.

==========================  =====================================================================
:mod:`.html_text`           Main content extraction from web pages using composite text density
:mod:`.language`            Language identification using naive Bayes over character n-grams
:mod:`.quality`             Repetition rules and similarity to a trusted corpus
:mod:`.secret_scan`         Credential detection and redaction using a random forest
:mod:`.simhash`             Near-duplicate clustering using a Gray-order index
:mod:`.paragraph_sketch`    Fingerprints that identify changed paragraphs between two versions
:mod:`.mixing`              Source mixing to target weights using Pareto order sampling
:mod:`.token_counts`        Incremental token counts that avoid re-encoding edited text
:mod:`.sampled_pieces`      Reproducible SentencePiece segmentation sampling and decoding
:mod:`.token_files`         Binary token ID files with Elias-Fano document boundaries
==========================  =====================================================================

Functions named ``with_...`` return the input DataFrame with extra columns. These replace input
columns of the same name; all other columns are preserved, regardless of their names.
"""
