"""Small test corpora and pure-Python reference implementations. All texts, including edge cases, are synthetic."""

import random
import re
import string
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "ta",
    "re",
    "mi",
    "on",
    "sul",
    "ka",
    "de",
    "ing",
    "lo",
    "ver",
    "ção",
    "un",
    "bi",
    "pha",
    "gor",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  leading   and trailing  ",
    "a\u00a0b\u2003c\x1cd\x85e",
    "ÉCOLE İstanbul ΟΔΟΣ Straße e\u0301 \u0301x",
    "漢字かな 😀🧪 \U0010ffff \x00 \ufffd",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b it's",
    "x\n\nx\nx \r\n \n \n#*$%&|<> 1234567890",
    "a" * 3000,
    " " * 70 + "-" * 70,
]

TOY_PIECES = {
    "▁": -2.1,
    "a": -1.7,
    "b": -2.3,
    "é": -3.3,
    "▁a": -2.6,
    "ab": -2.9,
    "ba": -3.1,
    "▁ab": -3.6,
    "aé": -4.2,
}

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, words: int = 120) -> str:
    """Generate deterministic text from synthetic words, ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways, selected by the seed."""
    words = prose(seed).split()
    return (
        " ".join(word + "###" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(20)),
    )[seed % 4]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, adding constant ``extra_columns`` to test column name collisions."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    docs_df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return docs_df.select("*", *(lit("theirs").alias(name) for name in extra_columns))


def reference_split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def enumerate_segmentations(
    text: str, pieces: Iterable[str]
) -> Iterator[tuple[str, ...]]:
    """Yield every segmentation of the text into the given pieces."""
    if not text:
        yield ()
    for piece in pieces:
        if text.startswith(piece):
            yield from (
                (piece, *rest)
                for rest in enumerate_segmentations(text[len(piece) :], pieces)
            )


def serialize_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model with ``<unk>`` and the given pieces to protobuf wire format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(piece, score, 1) for piece, score in scores.items()
    )
