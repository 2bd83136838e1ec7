"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator: near-duplicate documents (``minhash``) and vectors
(``vector_forest``), nearest neighbours (``small_world``), toxicity
(``compression``), quality (``preference``), address reputation (``hosts``),
source mixing (``mixing``), sequence packing (``packing``), token files
(``token_files``), transcripts (``transcripts``), exact copies (``exact_copies``),
collocations (``collocations``) and runs of repeated words (``periodic``).
"""
