"""Small test corpora and single-machine reference implementations of the operators.

All texts are synthetic, including the malformed and edge-case ones.
"""

import random
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelcast.llm.corpus import SCHEMAS
from panelcast.llm.encoding import tokenizer_path
from panelcast.sources.tables import create_local_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh".split(),
    "de": "sch ung keit ein ü ß ge ver pf tz ach lich".split(),
    "fr": "é eau aux oi que ment è ç elle ier eux tre".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "12 345 !?",
    "It's  two\n\n spaces  and  more 　 ",
    "İstanbul ǅ é ΟΔΟΣ, 日本語のテキスト。🙂 \x00 end",
    "before <|endoftext|> after<|endoftext|>  <|startoftext|>x",
    "x" * 30_000,
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    "id",
    "version",
    "kept",
    "ticket",
    "identity",
    "rated_source",
    "merit",
    "row",
    "size",
    "count",
    "a.b",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of random words in one of three synthetic languages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def replace_words(text: str, *positions: int) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"changed{position}"
    return " ".join(words)


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy string columns for ``INTERNAL_COLUMN_NAMES`` and ``names`` to expose name collisions."""
    return df.selectExpr(
        "*",
        *(
            f"'clutter' AS `{name}`"
            for name in dict.fromkeys([*INTERNAL_COLUMN_NAMES, *names])
        ),
    )


def write_corpus_table(data_dir: Path, name: str, rows: Iterable[Sequence]) -> str:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_texts(data_dir: Path, texts: Iterable[str | None]) -> str:
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return write_corpus_table(data_dir, "documents", rows)


def read_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def piece_model(name: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    if name.endswith(".model"):
        return piece_model(name).encode(text or "")
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def is_similar(first: set, second: set) -> bool:
    return bool(first) and 100 * len(first & second) >= 80 * len(first | second)


def brute_force_edges[T](
    items: Mapping[int, T], is_linked: Callable[[T, T], bool]
) -> list[tuple[int, int]]:
    return [
        (src, dst)
        for src, dst in combinations(items, 2)
        if is_linked(items[src], items[dst])
    ]


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
