"""Token counts of whole texts without encoding every word again.

A text is cut into pre-tokens before each space that a visible character
follows. A byte-level BPE tokenizer never merges across such a cut, so a text's
token count is the sum of its pre-tokens' counts, and these come from two tiers:

1. a table of frequent pre-tokens with their token counts, at most ``table_size``
   entries, broadcast to all workers;
2. each worker's own bounded cache, which the tokenizer fills with what the
   table lacks.

No pre-token is ever shuffled, and each text is read once. The table's entries come
from a small sample of texts; it affects speed alone, never a count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.encoding import read_definition, worker_tokenizer

TABLE_SIZE = 32_768
# The sample from which frequent pre-tokens are taken: so many texts, and of each at most so many characters.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 4_000, 10_000
CACHE_SIZE = 400_000
LONGEST_KEPT = 64

_CUT = re.compile(r" (?=\S)")
_SPACE_RUN = re.compile(r" (?!\S)")


def split_pretokens(text: str) -> list[str]:
    """Pre-tokens of a text; all but the first stand for themselves with a space before."""
    return _CUT.split(text) if _SPACE_RUN.search(text) else text.split(" ")


def frequent_pretokens(documents: DataFrame, text: str = "text", table_size: int = TABLE_SIZE) -> list[str]:
    """The pre-tokens that stand most often in a bounded sample of the texts."""
    counts: Counter[str] = Counter()
    for row in documents.select(F.substring(text, 1, SAMPLE_CHARACTERS)).limit(SAMPLE_TEXTS).collect():
        counts.update(p for p in split_pretokens(row[0] or "")[1:] if len(p) <= LONGEST_KEPT)
    return [piece for piece, _ in counts.most_common(table_size)]


def count_tokens(documents: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                 table_size: int = TABLE_SIZE) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row; n_bytes is the text's length in UTF-8.

    ``tokenizer_file`` is a byte-level BPE tokenizer of the tokenizers library
    with the usual split pattern, in which words take the space before them.
    Special strings inside a text count as the library counts them; none are
    added. A null or empty text has 0 tokens; repeated rows stay; columns other
    than the two named are ignored.
    """
    definition = read_definition(tokenizer_file)
    tokenizer = worker_tokenizer(definition)[0]
    pieces = frequent_pretokens(documents, text, table_size)
    lengths = [len(e.ids) for e in tokenizer.encode_batch_fast([" " + p for p in pieces], add_special_tokens=False)]
    shared = documents.sparkSession.sparkContext.broadcast((definition, dict(zip(pieces, lengths))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, table = shared.value
        tokenizer, cache, special = worker_tokenizer(definition)

        def encoded_length(value: str) -> int:
            return len(tokenizer.encode_batch_fast([value], add_special_tokens=False)[0].ids)

        def missed_length(pretoken: str) -> int:
            n = cache.get(pretoken)
            if n is None:
                n = encoded_length(" " + pretoken)
                if len(pretoken) <= LONGEST_KEPT:
                    cache.put(pretoken, n)
            return n

        def text_length(value: str) -> int:
            if not value or special and special.search(value):
                return encoded_length(value)
            first, *rest = split_pretokens(value)
            known = list(map(table.get, rest))
            if None in known:
                known = [missed_length(p) if n is None else n for p, n in zip(rest, known)]
            return encoded_length(first) + sum(known)

        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            counts = pa.array([text_length(value.as_py()) for value in texts], pa.int64())
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, counts], ["doc_id", "n_bytes", "n_tokens"])

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
