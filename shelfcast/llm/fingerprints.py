"""SimHash fingerprints of documents, and finding those that nearly agree.

Every word and every pair of neighbouring words of a text votes, with its
length as weight, for or against each bit of the fingerprint by its own hash.
Texts with most of their words in common get fingerprints that agree in most
bits.

To find all fingerprints within a radius, the bits are cut into blocks. Two
fingerprints that differ in no more bits than the radius agree in enough whole
blocks; a table keyed by each choice of blocks therefore holds every such pair
under an equal key. That suits a radius of a few bits. For a wide one there are
few, long blocks, and a query asks for all values of a block that differ in a
few bits from its own.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.tables import keyed_texts, read_documents, stored

BITS = 128
RADIUS = 3
# Texts that share four fifths of their five-word passages differ in 7 bits as a
# median and in 20 at most, but for about one in 700.
COPY_RADIUS = 20
SPACES = r"[\x20\x09-\x0D]+"
GROUP_BITS = 20

_PAIR = 0x0000000100000001


def _votes() -> list[Column]:
    """Sums for two bits each, 32 bits apart, over hashed and weighted terms."""
    sums = []
    for half in range(BITS // 64):
        for k in range(32):
            bits = lambda h: F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_PAIR))
            votes = F.col("word_weight") * bits(f"word{half}") + F.col("pair_weight") * bits(f"pair{half}")
            sums.append(F.sum(votes).alias(f"v{half}_{k}"))
    return [*sums, F.sum(F.col("word_weight") + F.col("pair_weight")).alias("weight")]


def _fingerprint() -> Column:
    """The votes as hexadecimal digits; a tie counts against the bit."""
    words = []
    for half in range(BITS // 64):
        total = F.lit(0).cast("long")
        for k in range(32):
            votes = F.col(f"v{half}_{k}")
            for shift in (0, 32):
                count = F.shiftrightunsigned(votes, shift).bitwiseAND(F.lit(0xFFFFFFFF))
                bit = 1 << (k + shift) if k + shift < 63 else -(1 << 63)
                total = total.bitwiseOR(F.when(2 * count > F.col("weight"), F.lit(bit).cast("long")).otherwise(F.lit(0).cast("long")))
        words.append(F.lpad(F.hex(total), 16, "0"))
    return F.lower(F.concat(*words))


def fingerprinted(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the ``fingerprint`` of each row's ``text``. Equal texts have
    equal fingerprints; a text without words has only zero bits."""
    words = texts.select(*keys, F.split(F.coalesce("text", F.lit("")), SPACES).alias("words"))
    neighbours = F.arrays_zip(F.col("words").alias("word"), F.slice("words", F.lit(2), F.size("words")).alias("after"))
    terms = words.select(*keys, F.explode(neighbours).alias("t")).select(*keys, "t.word", "t.after")
    length = F.length("word").cast("long")
    hashed = terms.select(
        *keys,
        length.alias("word_weight"),
        F.when(F.col("after").isNull(), F.lit(0)).otherwise(length + F.length("after")).alias("pair_weight"),
        *[F.xxhash64(F.lit(half), "word").alias(f"word{half}") for half in range(BITS // 64)],
        *[F.xxhash64(F.lit(half), "word", "after").alias(f"pair{half}") for half in range(BITS // 64)],
    )
    return hashed.groupBy(*keys).agg(*_votes()).select(*keys, _fingerprint().alias("fingerprint"))


def likeness(left: str, right: str) -> Column:
    """The share of bits in which two fingerprints agree."""
    differing = [
        F.bit_count(F.conv(F.substring(left, at, 8), 16, 10).cast("long").bitwiseXOR(F.conv(F.substring(right, at, 8), 16, 10).cast("long")))
        for at in range(1, BITS // 4, 8)
    ]
    return 1 - sum(differing[1:], differing[0]) / float(BITS)


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS, equal_blocks: int = 1) -> DataFrame:
    """``(fingerprint, other)``: for each distinct fingerprint of ``queries``
    all distinct ones of ``fingerprints`` that differ in at most ``radius`` bits.

    There are ``radius + equal_blocks`` blocks and a table for each choice of
    ``equal_blocks`` of them; more of them make longer keys, for more texts.
    """
    blocks = radius + equal_blocks
    cuts = [round(k * BITS / 4 / blocks) for k in range(blocks + 1)]
    digits = lambda k: F.substring("fingerprint", cuts[k] + 1, cuts[k + 1] - cuts[k])
    tables = F.array(*[F.concat_ws("-", F.lit(str(n)), *map(digits, chosen)) for n, chosen in enumerate(combinations(range(blocks), equal_blocks))])
    left = queries.select("fingerprint").distinct().withColumn("key", F.explode(tables))
    right = fingerprints.select("fingerprint").distinct().select(F.col("fingerprint").alias("other"), F.explode(tables).alias("key"))
    near = left.join(right, "key").where(likeness("fingerprint", "other") >= 1 - radius / BITS)
    return near.select("fingerprint", "other").distinct()


def _probed_blocks(radius: int, fingerprints: int) -> list[tuple[int, int, int]]:
    """First digit, number of digits and probed bits of each block.

    Every pair within the radius differs in some block in no more than its
    probed bits, as these and one more for each block exceed the radius. The
    number of blocks is the one with the fewest probes and expected matches."""

    def cut(blocks: int) -> list[tuple[int, int, int]]:
        cuts = [round(k * BITS / 4 / blocks) for k in range(blocks + 1)]
        return [(cuts[k], cuts[k + 1] - cuts[k], (radius + 1 + k) // blocks - 1) for k in range(blocks)]

    def work(blocks: list[tuple[int, int, int]]) -> float:
        return sum(comb(4 * size, n) * (1 + fingerprints / 16**size) for _, size, most in blocks for n in range(most + 1))

    return min((cut(blocks) for blocks in range(4, min(radius + 1, BITS // 8) + 1)), key=work)


def within_wide_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = COPY_RADIUS) -> DataFrame:
    """The same pairs as ``within_radius``, for a radius of 3 to some 30 bits and
    far fewer queries than fingerprints."""
    number = lambda start, size: F.conv(F.substring("fingerprint", start + 1, size), 16, -10).cast("long")
    known = fingerprints.select("fingerprint").distinct()
    blocks = _probed_blocks(radius, known.count())
    values = F.posexplode(F.array(*[number(start, size) for start, size, _ in blocks])).alias("block", "value")
    halves = lambda name: [number(16 * half, 16).alias(f"{name}{half}") for half in range(2)]
    flips = [
        (block, sum(1 << bit for bit in bits))
        for block, (_, size, most) in enumerate(blocks)
        for n in range(most + 1)
        for bits in combinations(range(4 * size), n)
    ]
    # A few thousand rows, whatever the number of fingerprints.
    flips = F.broadcast(queries.sparkSession.createDataFrame(flips, "block int, flip long"))
    asked = queries.select("fingerprint").distinct().select(*halves("own"), values).join(flips, "block")
    probes = asked.select("own0", "own1", "block", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    apart = sum((F.bit_count(F.col(f"own{half}").bitwiseXOR(F.col(f"other{half}"))) for half in range(2)), F.lit(0))
    # A pair that meets in several blocks counts in the first of them.
    first = F.lit(None).cast("int")
    for block, (start, size, most) in reversed(list(enumerate(blocks))):
        bits = ((1 << 4 * size) - 1) << (BITS - 4 * (start + size))
        parts = [int.from_bytes(half, signed=True) for half in (bits.to_bytes(16)[:8], bits.to_bytes(16)[8:])]
        differing = [F.bit_count(F.col(f"own{half}").bitwiseXOR(F.col(f"other{half}")).bitwiseAND(F.lit(part).cast("long"))) for half, part in enumerate(parts)]
        first = F.when(differing[0] + differing[1] <= most, block).otherwise(first)
    near = probes.join(known.select(*halves("other"), values), ["block", "value"]).where((apart <= radius) & (first == F.col("block")))
    digits = lambda name: F.lower(F.concat(*[F.lpad(F.hex(f"{name}{half}"), 16, "0") for half in range(2)]))
    return near.select(digits("own").alias("fingerprint"), digits("other").alias("other"))


def _with_last_before(groups: DataFrame, bits: int = 64) -> DataFrame:
    """``groups`` of ``key`` and ``last`` with ``before``: the ``last`` of the
    next smaller key, NULL for the smallest.

    Keys are compared with those that differ from them in the lowest
    ``GROUP_BITS`` bits only, which bounds every window whatever the keys are;
    the first of each such range looks its neighbour up among the ranges.
    """
    if bits <= GROUP_BITS:
        return groups.withColumn("before", F.lag("last").over(Window.partitionBy(F.lit(0)).orderBy("key")))
    ranged = groups.withColumn("range", F.shiftright("key", GROUP_BITS))
    ranges = ranged.groupBy(F.col("range").alias("key")).agg(F.max("last").alias("last"))
    ranges = _with_last_before(ranges, bits - GROUP_BITS).select(F.col("key").alias("range"), F.col("before").alias("outside"))
    inside = F.lag("last").over(Window.partitionBy("range").orderBy("key"))
    found = ranged.withColumn("inside", inside).join(ranges, "range")
    return found.select("key", "last", F.coalesce("inside", "outside").alias("before"))


def previous_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, previous_id, previous_chars)`` for each distinct ``doc_id``;
    the last document comes before the first. Only ids are sorted, not texts."""
    sizes = documents.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.length("text")).alias("chars"))
    groups = stored(sizes.select(F.col("doc_id").alias("key"), F.struct("doc_id", "chars").alias("last")))
    end = groups.agg(F.max("last").alias("end"))
    before = _with_last_before(groups).crossJoin(F.broadcast(end)).withColumn("before", F.coalesce("before", "end"))
    return before.select(F.col("key").alias("doc_id"), F.col("before.doc_id").alias("previous_id"), F.col("before.chars").alias("previous_chars"))


def with_edited_text(documents: DataFrame, previous: DataFrame) -> DataFrame:
    """``(doc_id, text, edited)``: each text also with its last quarter replaced
    by as much of the start of the next document. A document sends the one
    before it no more of its text than that needs.

    Both joins read the texts of rows with an id, dealt by it, so that Spark
    shuffles them once."""
    quarter = lambda n: F.floor(n / 4).cast("int")
    known = documents.where("doc_id is not null")
    starts = (
        known.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next_text"))
        .join(previous.withColumnRenamed("doc_id", "next_id").hint("merge"), "next_id")
        .select(F.col("previous_id").alias("doc_id"), F.substr("next_text", F.lit(1), quarter(F.col("previous_chars"))).alias("start"))
        .groupBy("doc_id")
        .agg(F.min("start").alias("start"))
    )
    n = F.length("text")
    start = F.coalesce("start", F.lit(""))
    edited = F.concat(F.substr("text", F.lit(1), n - quarter(n)), F.substr(start, F.lit(1), quarter(n)))
    others = documents.where("doc_id is null").withColumn("start", F.lit(None).cast("string"))
    followed = known.join(starts.hint("merge"), "doc_id", "left").unionByName(others)
    return followed.select("doc_id", "text", edited.alias("edited"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and of the same text with its last
    quarter replaced by the start of the next document, and how alike they are.

    For documents whose id is divisible by 100, ``n_near`` counts the other
    documents whose fingerprint differs in at most ``COPY_RADIUS`` bits. A NULL
    text counts as empty, equal rows count once, and an empty table has no
    result rows. A row without an id has no next document.
    """
    documents = keyed_texts(read_documents(spark, data_dir)).withColumn("text", F.coalesce("text", F.lit("")))
    previous = stored(previous_documents(documents))
    pairs = with_edited_text(documents, previous).select(
        "doc_id",
        F.xxhash64("text").alias("own"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.array("text", "edited").alias("texts"),
    )
    keys = ["doc_id", "own", "n_chars", "edited_sha256"]
    both = fingerprinted(pairs.select(*keys, F.posexplode("texts").alias("version", "text")), [*keys, "version"])
    prints = stored(
        both.groupBy(*keys).agg(F.max_by("fingerprint", -F.col("version")).alias("fingerprint"), F.max_by("fingerprint", "version").alias("edited_fingerprint"))
    )
    following = prints.join(previous, "doc_id").groupBy(F.col("previous_id").alias("doc_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    asked = F.col("doc_id") % 100 == 0
    sizes = prints.groupBy(F.col("fingerprint").alias("other")).agg(F.count("*").alias("documents"))
    near = within_wide_radius(prints.where(asked), prints).join(sizes, "other").groupBy("fingerprint").agg((F.sum("documents") - 1).alias("near"))
    return (
        prints.join(following, "doc_id", "left")
        .join(near, "fingerprint", "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            likeness("fingerprint", "next_fingerprint").alias("near_next"),
            F.when(asked, F.col("near")).alias("n_near"),
        )
    )
