"""Operators that turn raw web text into language-model training data.

Each module holds one operator on DataFrames and, below it, the job that
applies the operator to the stored tables:

* ``token_counts``     - tokens per document, counted without encoding repeats
* ``url_filter``       - allow or block page urls by rules and weighted terms
* ``chat_format``      - conversations as training windows with loss spans
* ``packing``          - documents into fixed-length token sequences
* ``quality``          - trained text quality scores
* ``near_duplicates``  - groups of documents whose shingle sets nearly agree
* ``repeated_text``    - removal of passages that occur in earlier documents
* ``personal_data``    - spans of e-mail, network, card and phone data
* ``vector_search``    - exact nearest vectors by inner product
* ``contamination``    - documents that contain benchmark questions
* ``graph_search``     - approximate nearest vectors over small-world graphs
* ``phrases``          - phrases that occur more often than chance
* ``conversation_repair`` - damaged conversations brought back to legal turns

``word_hashes`` is the vectorised word splitter that several of them share.
"""
