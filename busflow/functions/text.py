"""Text codecs and the word tokenizer, all as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are maximal runs of ASCII letters, digits, underscore and apostrophe;
# every other character separates words ("café" gives "caf"). Case is kept.
WORD_PATTERN = "[A-Za-z0-9_']+"


def decode_utf8(data: Column) -> Column:
    """Bytes -> text, or NULL when the bytes are not valid UTF-8.

    Overlong forms, surrogates and stray bytes are invalid. An empty body
    decodes to the empty string; newlines are kept.
    """
    return F.try_validate_utf8(data.cast("string"))


def decode_messages(df: DataFrame, data_col: str = "data", out: str = "text") -> DataFrame:
    """Add ``text`` (decoded body or NULL) and ``valid`` (whether it decoded)."""
    return (df.withColumn(out, decode_utf8(F.col(data_col)))
              .withColumn("valid", F.col(out).isNotNull() | F.col(data_col).isNull()))


def encode_utf8(text: Column) -> Column:
    """Text -> UTF-8 bytes."""
    return F.encode(text, "UTF-8")


def encode_messages(df: DataFrame, text_col: str = "text", out: str = "data") -> DataFrame:
    """Add ``data``: the UTF-8 bytes of a text column (message bodies)."""
    return df.withColumn(out, encode_utf8(F.col(text_col)))


def words_of(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Array of the word occurrences of a text, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count_of(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Number of word occurrences of a text (0 for NULL)."""
    # The size of NULL is -1 outside ANSI mode.
    return F.when(text.isNull(), 0).otherwise(F.size(words_of(text, pattern))).cast("long")


def extract_words(df: DataFrame, text_col: str = "text", pattern: str = WORD_PATTERN,
                  keep: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """One row per word occurrence: kept columns, 1-based ``position``, ``word``."""
    return df.select(*keep, F.posexplode(words_of(F.col(text_col), pattern)).alias("pos0", "word")) \
             .select(*keep, (F.col("pos0") + 1).cast("int").alias("position"), "word")


def format_count(word: Column, n: Column) -> Column:
    """The published text of a count: ``word: n``."""
    return F.concat(word, F.lit(": "), n.cast("string"))


def format_counts(df: DataFrame, word_col: str = "word", n_col: str = "n",
                  out: str = "body") -> DataFrame:
    """Replace word and count by the UTF-8 bytes ``word: n`` the word count publishes."""
    return df.withColumn(out, encode_utf8(format_count(F.col(word_col), F.col(n_col))))


def parse_count_body(body: Column) -> tuple[Column, Column]:
    """Inverse of ``format_counts``: split the decoded body at the last ': '."""
    text = F.decode(body, "UTF-8")
    word = F.regexp_extract(text, r"^(.*): (\d+)$", 1)
    n = F.regexp_extract(text, r"^(.*): (\d+)$", 2).cast("long")
    return word, n
