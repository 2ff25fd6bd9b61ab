"""Find credentials in text: known forms, and strings that pass tests of randomness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busflow.llm.common import read_table

#: Known forms in output order: kind, pattern, group that holds the secret, its least length.
FORMS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Strings to test for randomness.
CANDIDATES = ("random", r"[A-Za-z0-9+/_=-]{24,}", 0, 24)
#: Encodings told by their characters: pattern, alphabet, and the classes tested for uniformity, each as
#: what lies outside it and how many letters of the alphabet lie inside. The first that fits counts.
#: Letters alone are not taken for base 32: that a random string of 24 has no digit is a matter of 0.7%.
#: Its vowels are a class because ordinary words have more of them.
HEX = (r"^(?:[0-9A-F]+|[0-9a-f]+)$", "0123456789ABCDEF", (("[^0-4]", 5), ("[^5-9]", 5), ("[^A-F]", 6)))
BASE32 = (r"^(?=.*[2-7])(?:[A-Z2-7]+|[a-z2-7]+)={0,6}$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
          (("[^AEIOU]", 5), ("[^B-DF-HJ-NP-TV-Z]", 21), ("[^2-7]", 6)))
BASE64 = ("", "0123456789+/-_=ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
          (("[^0-9+/_=-]", 15), ("[^A-Z]", 26), ("[^a-z]", 26)))
#: Share of truly random strings tolerated among those dismissed as ordinary.
FALSE_DISMISSALS = 0.05

PIECES = "array<struct<kind:int,nth:int,gap:int,text:string,value:string>>"


def _pieces(text: Column, kind: int, pattern: str, group: int) -> Column:
    """Every match of one pattern with the length of the text since the match before."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    pieces = F.transform(found, lambda m, nth: F.struct(
        F.lit(kind).alias("kind"), nth.alias("nth"), F.length(m["gap"]).alias("gap"), m["text"].alias("text"),
        m["value"].alias("value")))
    return F.when(text.rlike(pattern), pieces.cast(PIECES)).otherwise(F.array().cast(PIECES))


def _disagreement(text: Column, classes: tuple[tuple[str, int], ...]) -> Column:
    """Chi-squared statistic (two degrees of freedom) of character classes against a uniform alphabet."""
    size = sum(share for _, share in classes)
    expected = [F.length(text) * share / size for _, share in classes]
    counts = [F.length(F.regexp_replace(text, other, "")) for other, _ in classes]
    return sum(((n - e) * (n - e) / e for n, e in zip(counts, expected, strict=True)), F.lit(0.0))


def _moments(text: Column, alphabet: str) -> Column:
    """One pass over the characters' ranks in the alphabet, counted from its middle."""
    start = F.expr("named_struct('first', double(null), 'last', double(null), 'sum', 0D, 'squares', 0D, "
                   "'products', 0D, 'changes', 0D)")

    def step(m: Column, c: Column) -> Column:
        x = F.instr(F.lit(alphabet), c) - F.lit((len(alphabet) + 1) / 2)
        return F.struct(
            F.coalesce(m["first"], x).alias("first"), x.alias("last"), (m["sum"] + x).alias("sum"),
            (m["squares"] + x * x).alias("squares"),
            (m["products"] + F.coalesce(m["last"] * x, F.lit(0.0))).alias("products"),
            (m["changes"] + F.when((m["last"] > 0) != (x > 0), 1.0).otherwise(0.0)).alias("changes"))

    return F.aggregate(F.split(text, ""), start, step)


def with_random_p_value(strings: DataFrame) -> DataFrame:
    """Add ``p``: how well ``text`` agrees with uniform independent draws from its alphabet.

    The alphabet is hexadecimal or base 32, in either case and without padding,
    if all characters fit it, and base 64 otherwise. A chi-squared test compares
    classes of characters with their share of the alphabet. A runs test about
    the middle of the alphabet and the serial correlation of neighbours give two
    normal scores, whose squares add to a second chi-squared value. Both have
    two degrees of freedom, where the p-value is exp(-x/2). The smaller one
    counts, doubled for the two looks.
    """
    text, coded, n, m = F.col("text"), F.col("coded"), F.length("coded"), F.col("moments")
    is_hex, is_base32 = (text.rlike(pattern) for pattern, *_ in (HEX, BASE32))

    def by_encoding(measure, item: int) -> Column:
        return (F.when(F.col("encoding") == 0, measure(coded, HEX[item]))
                .when(F.col("encoding") == 1, measure(coded, BASE32[item])).otherwise(measure(coded, BASE64[item])))

    mean = m["sum"] / n
    spread = m["squares"] - n * mean * mean
    shared = m["products"] - mean * (2 * m["sum"] - m["first"] - m["last"]) + (n - 1) * mean * mean
    return (strings
            .withColumn("encoding", F.when(is_hex, 0).when(is_base32, 1).otherwise(2))
            .withColumn("coded", F.when(F.col("encoding") < 2, F.upper(F.rtrim(text, F.lit("=")))).otherwise(text))
            .withColumn("moments", by_encoding(_moments, 1))
            .withColumn("uniform", by_encoding(_disagreement, 2))
            .withColumn("runs", (m["changes"] - (n - 1) / 2) / F.sqrt((n - 1) / 4))
            .withColumn("serial", F.when(spread > 0, shared / spread * F.sqrt(n)).otherwise(F.sqrt(n)))
            .withColumn("p", F.least(F.lit(1.0), 2 * F.exp(-F.greatest(
                "uniform", F.col("runs") * F.col("runs") + F.col("serial") * F.col("serial")) / 2)))
            .drop("encoding", "coded", "moments", "uniform", "runs", "serial"))


def find_secrets(df: DataFrame, doc_id: Column, text: Column) -> DataFrame:
    """Secrets as rows of ``row_id, doc_id, start, kind, end, text``.

    ``kind`` indexes FORMS; one more means a string that looks random and
    overlaps no known form. Offsets count code points, ends are exclusive.
    Every input row is seen at least once, with a null ``kind`` if it has no
    secret (as for null and empty texts) and for matches that were dropped;
    ``row_id`` tells repeated rows apart.

    A string is dismissed as ordinary by Benjamini-Hochberg over the strings
    of its document, each p-value divided by the string's length relative to
    the mean: long strings, where the tests see more, go more readily.
    """
    body = F.coalesce(text, F.lit(""))
    forms = [*FORMS, CANDIDATES]
    found = (df.select(F.monotonically_increasing_id().alias("row_id"), doc_id.alias("doc_id"),
                       F.concat(*(_pieces(body, k, pattern, group) for k, (_, pattern, group, _) in enumerate(forms)))
                       .alias("pieces"))
             .select("row_id", "doc_id", F.explode_outer("pieces").alias("m")).select("row_id", "doc_id", "m.*"))
    least = F.element_at(F.array(*(F.lit(n) for *_, n in forms)), F.col("kind") + 1)
    row = Window.partitionBy("row_id")
    up_to = Window.partitionBy("row_id", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    by_start = row.orderBy("start")
    known = F.col("kind") < len(FORMS)
    placed = (found
              .withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("text"), F.lit(0))).over(up_to).cast("int"))
              .withColumn("start", F.col("end") - F.length("text"))
              .withColumn("kept", F.coalesce(F.length("value") >= least, F.lit(False)))
              .withColumn("before", F.max(F.when(known & F.col("kept"), F.col("end"))).over(
                  by_start.rangeBetween(Window.unboundedPreceding, 0)))
              .withColumn("after", F.min(F.when(known & F.col("kept"), F.col("start"))).over(
                  by_start.rangeBetween(0, Window.unboundedFollowing)))
              .withColumn("kept", F.col("kept") & (known | ~F.coalesce(
                  (F.col("before") > F.col("start")) | (F.col("after") < F.col("end")), F.lit(False)))))
    tested = F.col("kept") & ~known
    scored = (with_random_p_value(placed.withColumn("text", F.when(F.col("kept"), F.col("text"))))
              .withColumn("p", F.when(tested, F.col("p") * F.avg(F.when(tested, F.length("text"))).over(row)
                                      / F.length("text")))
              .withColumn("rank", F.row_number().over(row.orderBy(F.col("p").asc_nulls_last())))
              .withColumn("dismissed", F.coalesce(F.max(F.when(
                  F.col("p") <= F.col("rank") * FALSE_DISMISSALS / F.sum(tested.cast("int")).over(row),
                  F.col("rank"))).over(row), F.lit(0)))
              .withColumn("kept", F.col("kept") & (known | (F.col("rank") > F.col("dismissed")))))
    return scored.select("row_id", "doc_id", *(F.when(F.col("kept"), F.col(c)).alias(c)
                                               for c in ("start", "kind", "end", "text")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*(F.lit(kind) for kind, *_ in [*FORMS, CANDIDATES]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])),
                        ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"), F.col("doc_id"), F.col("text"))
    span = F.struct("start", "kind", "end")
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{kind}") for k, (kind, *_) in enumerate(FORMS)]
    return (found.groupBy("row_id", "doc_id")
            .agg(*counts, F.array_sort(F.collect_list(F.when(F.col("kind") < len(FORMS), span))).alias("known"),
                 F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("all"))
            .select("doc_id", *(f"n_{kind}" for kind, *_ in FORMS),
                    F.sha2(span_text(F.col("known")), 256).alias("base_sha256"), span_text(F.col("all")).alias("spans")))
