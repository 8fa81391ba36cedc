"""Token counts of texts, for budgets and length limits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carekpi.llm.batches import by_bytes
from carekpi.llm.word_pieces import read_tokenizer, tokenizer_path

BATCH_BYTES = 4 << 20


@lru_cache(maxsize=2)
def _piece_model(content: bytes) -> Callable[[list[str]], list[int]]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]


def token_count(text: Column, tokenizer: str | None = None) -> Column:
    """Number of tokens of each whole text, without begin, end or other added tokens; 0 for null or empty text.

    ``tokenizer`` is the path of a ``.json`` file of the tokenizers library (default: ``word_bpe_49k.json`` in
    TOKENIZER_DIR) or of a ``.model`` file of sentencepiece.  Only lengths leave the Arrow function.  It encodes
    batches of about equal bytes.  Where the tokenizer drops white space, texts are cut there, so that a long text
    costs no more memory than short ones and repeated pieces are encoded once.
    """
    path = tokenizer_path(tokenizer, "word_bpe_49k.json")
    if path.endswith(".model"):
        with open(path, "rb") as file:
            content = file.read()
    else:
        content = read_tokenizer(path)

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if isinstance(content, bytes):
            lengths = _piece_model(content)
        else:
            from carekpi.llm.library_tokens import length_encoder

            lengths = length_encoder(content)
        for column in columns:
            whole = pa.RecordBatch.from_arrays([column], names=["text"])
            found: list[int] = []
            for batch in by_bytes([whole], "text", BATCH_BYTES):
                found += lengths([t or "" for t in batch.column("text").to_pylist()])
            yield pa.array(found, pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Per document: bytes in UTF-8, tokens, and whether it has more than ``limit`` tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
