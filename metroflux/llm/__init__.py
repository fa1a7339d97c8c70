"""Operators that prepare text corpora for language-model training.

``quality_rules``   document and host quality rules
``quality_model``   co-trained quality classifier over text and page metadata
``near_dedup``      SimHash near-duplicates by ball hashing
``warc``            WARC archives: writing with revisit records, sequential reading
``toxicity``        toxic passages as maximum-scoring segments
``bpe``             byte-pair encoding with chunk reuse
``decontaminate``   benchmark passages found by the q-gram lemma
``pii``             personal data by a skip-chain conditional random field
``url_rules``       URL verdicts from fixed and mined rules
``passage_dedup``   repeated passages by suffix arrays
``fingerprints``    prefix polynomial hashes and the likeness of edited texts
``whitening``       whitened embeddings by Golub-Kahan-Lanczos bidiagonalisation
``token_alignment`` tokens of two tokenizers lined up by merge path

Each module holds the general operator and one job that applies it to a folder of tables.
"""
