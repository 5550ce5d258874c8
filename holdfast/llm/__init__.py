"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

* Filtering: ``toxicity``, ``quality``, ``secrets`` and ``decontamination``.
* Deduplication: ``simhash`` for whole documents and ``substrings`` for passages.
* Tokenization: ``bpe`` and ``token_counts``.
* Formats: ``chat``, and ``warc`` with its ``capture_index``.

``queries`` applies each operator to a directory of tables, and ``stages`` wraps them as cleaning pipeline stages.
Result offsets are measured in code points, zero-based and end-exclusive.
"""
