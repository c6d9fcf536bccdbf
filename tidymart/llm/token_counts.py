"""Token counts of whole texts under a sentencepiece BPE model, merging only what needs it.

The model merges no piece across the start of a run of spaces or a line feed, so a text's count
is the sum over its pre-tokens: stretches that begin there. Before the job starts, every
vocabulary string is checked for being encoded, alone, as one token. Pre-tokens in that set
count as one; only the others are merged by the library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidymart.llm.texts import documents

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
#: Counts of merged pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 500_000

_SPACE = "▁"
_PRE_TOKEN = re.compile(" +[^ \n]*|\n[^ \n]*")


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> frozenset[str]:
    """Pre-tokens that are one token: vocabulary strings which the library encodes as themselves alone.

    Also proves that pre-tokens are independent, and raises ValueError for a model where they are not:
    one with a piece that holds a space mark or line feed after another character, or one that
    rewrites texts before it splits them.
    """
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [p for i, p in enumerate(pieces) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    if any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in pieces):
        raise ValueError("a piece of this model spans two pre-tokens")
    if model.encode(" a  ﬁ ", out_type=str) and model.decode(model.encode(" a  ﬁ ")) != " a  ﬁ ":
        raise ValueError("this model normalises texts")
    marked = [p for p in pieces if p.startswith(_SPACE) and p.strip(_SPACE)]
    alone = model.encode([p.replace(_SPACE, " ")[1:] for p in marked], out_type=str, num_threads=1)
    return frozenset(p.replace(_SPACE, " ") for p, found in zip(marked, alone) if found == [p])


class TokenCounter(dict):
    """Token counts by pre-token."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.model, self.whole = model, whole

    def __missing__(self, pre_token: str) -> int:
        if pre_token == " ":
            count = 1
        elif pre_token[0] == " ":  # the library puts one space before every text
            count = len(self.model.encode(pre_token[1:]))
        else:
            count = len(self.model.encode(pre_token)) - 1
        self[pre_token] = count
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if _SPACE in text or "\0" in text:  # a literal space mark can join the spaces after it
            return len(self.model.encode(text))
        if len(self) > REMEMBERED + len(self.whole):
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        return sum(map(self.__getitem__, _PRE_TOKEN.findall(" " + text)))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) per row, as the library encodes the whole text without begin or end tokens.

    Null and empty texts have none. Repeated rows and null ids stay as they are.
    """
    whole = whole_tokens(sentencepiece.SentencePieceProcessor(model_file=model_path))
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name)), whole)
        for batch in batches:
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([counter.count(t.as_py()) for t in batch.column(2)], pa.int64())], names=["id", "n_bytes", "n_tokens"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(counted, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds the context limit."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(documents(spark, data_dir), os.path.join(folder, MODEL_FILE))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
