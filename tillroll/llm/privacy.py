"""Personal data in texts: direct identifiers, and terms that give them away.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.graph import connected_components
from tillroll.llm.shared import checkpointed, documents, text_key

#: Patterns of the direct identifiers, in the order in which spans with one start are listed.  They find
#: the leftmost matches in one pass: possessive repeats never try a shorter run, and a match starts
#: where its run of characters does.
IDENTIFIERS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/])[A-Za-z0-9_+/]{20,}+(?!@)",
}
#: Kinds in the order in which they are replaced: a secret can hold the digits of a card.
_REPLACED = ["email", "secret", "ip", "card", "phone"]
#: Where letters and digits meet.  Random strings change between them often, words and names with a number don't.
_CHANGE, SECRET_RUN = "(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])", 8
#: A character that each kind must contain, looked for first.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: A run of letters, with their marks, and what bounds it.
TERM = r"\p{L}[\p{L}\p{M}]*+"
_BEFORE, _AFTER = r"(?iu)(?<![\p{L}\p{M}])", r"(?![\p{L}\p{M}])"
#: Ids of cloud access keys, which can hold few digits.
ACCESS_KEY = "^A[KS]IA[A-Z0-9]{16}$"
#: Samples of a text's three-word runs, and runs in each; texts that share a whole sample are near copies.
SAMPLES, RUNS = 8, 6
#: Parts in which the documents of one term are joined, so that a common term is spread over tasks.
PARTS = 32
#: Slots of the filters that single out candidate terms and the texts that hold them, and those kept in one byte.
SLOTS, EACH = 7 << 15, 7
#: About as many texts show early which terms are too common to reveal anyone.
GLANCE = 10_000


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern is an identifier."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "secret":
        return match.rlike(ACCESS_KEY) | (F.regexp_count(match, F.lit(_CHANGE)) * SECRET_RUN >= F.length(match))
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _found(text: Column, kind: str) -> tuple[Column, Column]:
    """The matches of a kind, and the texts between them."""
    may = text.contains(_NEEDS[kind]) if kind in _NEEDS else text.rlike("[0-9]")
    pattern = IDENTIFIERS[kind]
    matches = F.when(may, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return matches, F.split(text, pattern, -1)


def _with_starts(pieces: DataFrame) -> DataFrame:
    """``start`` of each match, from the lengths of the matches (``size``) and of the texts before them (``gap``)."""
    upto = Window.partitionBy("doc_id", "key", "kind", "what").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    return pieces.withColumn("start", F.sum(F.col("gap") + F.col("size")).over(upto) - F.col("size"))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """A row for each direct identifier in the texts.

    Returns doc_id, key (hash of the text), kind, value, start and size (code points).
    Equal rows of ``docs`` count once.
    """
    rows = docs.select("doc_id", text_key("text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    parts = []
    for kind in IDENTIFIERS:
        rows = rows.withColumn(f"{kind}_found", _found(F.col("text"), kind)[0])
        rows = rows.withColumn(f"{kind}_gaps", F.when(F.size(f"{kind}_found") > 0, _found(F.col("text"), kind)[1]))
        gaps = F.col(f"{kind}_gaps")
        parts.append(F.transform(f"{kind}_found", lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("nth"), F.length(F.get(gaps, i)).alias("gap"), F.length(m).alias("size"),
            _holds(kind, m).alias("holds"), m.alias("value"))))
    pieces = rows.select("doc_id", "key", F.explode(F.concat(*parts)).alias("m")).select("doc_id", "key", "m.*", F.lit("").alias("what"))
    return _with_starts(pieces.distinct()).where("holds").select("doc_id", "key", "kind", "value", "start", "size")


def _outside(text: Column) -> Column:
    """``text`` with spaces in place of e-mail addresses, the only identifiers that hold names."""
    found, gaps = _found(text, "email")
    blank = lambda gap, match: F.concat(gap, F.coalesce(F.repeat(F.lit(" "), F.length(match)), F.lit("")))
    return F.when(text.contains("@"), F.array_join(F.zip_with(gaps, found, blank), "")).otherwise(text)


def _terms() -> Column:
    """The different terms of ``text`` outside identifiers, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_outside(F.col("text"))), F.lit(TERM), F.lit(0)))


def _copies(docs: DataFrame) -> DataFrame:
    """key and origin for each text that has near copies among ``docs``; they share one origin.

    The hashes of a text's three-word runs are sorted in a ring.  A sample is the first few from
    a fixed point of the ring on: texts that differ in few words share one, others next to never do.
    Texts themselves are not shuffled, only their samples.
    """
    words = docs.select(text_key("text").alias("key"), F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+").alias("words"))
    runs = words.select("key", F.sort_array(F.array_distinct(F.transform("words", lambda w, i: F.xxhash64(
        w, F.get("words", i + 1), F.get("words", i + 2))))).alias("runs"))
    points = [n * (2**64 // SAMPLES) - 2**63 for n in range(SAMPLES)]
    runs = runs.select("key", F.concat("runs", F.slice("runs", 1, RUNS)).alias("ring"),
                       F.sort_array(F.concat("runs", F.array(*map(F.lit, points)))).alias("marked"))
    before = lambda n: (F.array_position("marked", F.lit(points[n])) - 1 - n).cast("int")
    sample = lambda n: F.xxhash64(F.lit(n), F.slice("ring", before(n) + 1, F.lit(RUNS)))
    samples = checkpointed(runs.select("key", F.explode(F.array(*[sample(n) for n in range(SAMPLES)])).alias("sample")).distinct())
    shared = samples.groupBy("sample").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    links = samples.join(shared, "sample").select(F.col("key").alias("a"), F.col("low").alias("b"))
    return checkpointed(connected_components(links).select(F.col("node").alias("key"), F.col("root").alias("origin")))


def _spread() -> Column:
    """How many texts a group of rows has, near copies counted once; ``origin`` is null for texts without copies.

    Each text may occur once in a group.  Texts without copies are summed up before they are shuffled.
    """
    return F.count_distinct("origin") + F.count_if(F.col("origin").isNull())


def _filter(values: DataFrame) -> Callable[[Column], Column] | None:
    """A test that holds for all ``values`` (one column) and for few others; None if there are none.

    Every task gets its slots, of fixed size.  It spares shuffling most other rows; a join must follow.
    """
    slot = lambda value: F.pmod(F.xxhash64(value), F.lit(SLOTS)).cast("int")
    place = lambda value: F.floor(slot(value) / EACH).cast("int")
    used = (values.select(slot(F.col(values.columns[0])).alias("slot"), place(F.col(values.columns[0])).alias("place"))
            .groupBy("place").agg(F.bit_or(F.expr(f"shiftleft(1, slot % {EACH})")).alias("bits")).collect())  # at most SLOTS / EACH rows
    if not used:
        return None
    slots = bytearray(SLOTS // EACH)
    for row in used:
        slots[row.place] = row.bits
    held = lambda value: F.ascii(F.substring(F.lit(slots), place(value) + 1, F.lit(1)).cast("string"))
    return lambda value: F.getbit(held(value), slot(value) % EACH) == 1


def _held(docs: DataFrame, wanted: Callable[[Column], Column] | None = None) -> DataFrame:
    """key and terms of each different text, those that pass ``wanted``; joined by spaces, which takes far less room than a row for each."""
    terms = F.filter(_terms(), wanted) if wanted else _terms()
    return docs.select(text_key("text").alias("key"), F.array_join(terms, " ").alias("terms")).where("terms != ''").distinct()


def _each(held: DataFrame, *others: str) -> DataFrame:
    """A row for each term of a text."""
    return held.select("key", *others, F.explode(F.split("terms", " ")).alias("term"))


def _with_docs(held: DataFrame, terms: DataFrame) -> DataFrame:
    """``held`` (key, term) joined with ``terms`` (term), a common term in parts."""
    parts = terms.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return held.withColumn("part", F.pmod("key", F.lit(PARTS)).cast("int")).join(parts, ["term", "part"]).drop("part")


def _names(docs: DataFrame, least_share: float) -> DataFrame:
    """Terms that stand beside an e-mail address made of them: term, together (texts with both).

    Left out are those that too many other texts with an address hold to pass ``least_share``.
    """
    local = F.transform(_found(F.col("text"), "email")[0], lambda m: F.substring_index(F.lower(m), "@", 1))
    own = F.regexp_extract_all(F.array_join(local, " "), F.lit(TERM), F.lit(0))
    rows = docs.where(F.col("text").contains("@")).select(text_key("text").alias("key"), own.alias("own"), _terms().alias("terms"))
    terms = rows.select("key", "own", F.explode("terms").alias("term")).select("key", "term", F.array_contains("own", F.col("term")).alias("both"))
    return (terms.distinct().groupBy("term").agg(F.count_if("both").alias("together"), F.count("*").alias("seen"))
            .where((F.col("together") > 0) & (F.col("together") >= least_share * (F.col("seen") + 1))).select("term", "together"))


def _company(docs: DataFrame, identifiers: DataFrame, total: int, least_share: float, least_bits: float,
             least_docs: int) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Identifiers common enough to be judged by, with the texts that hold them; the terms these texts have often enough; near copies."""
    # Rarer identifiers lack support, and commoner ones can't become so much likelier.
    known = identifiers.select("doc_id", "key", "kind", "value").distinct().groupBy("kind", "value").agg(F.count("*").alias("known"))
    known = known.where(F.col("known").between(least_docs, total / 2**least_bits))
    holders = checkpointed(identifiers.select("key", "kind", "value").distinct().join(known, ["kind", "value"]))
    if holders.isEmpty():
        return None
    copies = _copies(docs)
    spread = holders.join(copies, "key", "left").groupBy("kind", "value").agg(_spread().alias("most")).where(F.col("most") >= least_docs)
    holders = checkpointed(holders.join(spread, ["kind", "value"]))
    holding = _filter(holders.select("key"))
    if holding is None:
        return None
    # A term in more documents than its identifiers' spread allows can't reveal one: this spares pairing common words.
    # Some other texts are looked at too: words that are common there need not be counted in all texts.
    glance = F.pmod(text_key("text"), F.lit(max(1, total // GLANCE))) == 0
    words = _held(docs.where(holding(text_key("text")) | glance)).join(holders.groupBy("key").agg(F.max("most").alias("most")), "key", "left")
    terms = (_each(words.join(copies, "key", "left"), "most", "origin").groupBy("term")
             .agg(_spread().alias("seen"), F.count("most").alias("near"), F.max("most").alias("most"))
             .where((F.col("near") >= least_docs) & (F.col("seen") * least_share <= F.col("most"))))
    return holders, checkpointed(terms.select("term", "most")), copies


def revealing_terms(docs: DataFrame, identifiers: DataFrame, least_share: float = 0.5, least_bits: float = 3.0,
                    least_docs: int = 3) -> DataFrame | None:
    """Where terms occur that give an identifier away: doc_id, key, term, nth, gap, size; None if there are none.

    A term and an identifier count as together wherever one document holds both, however far apart.
    The term reveals the identifier if ``least_share`` of all documents with the term have both, and if
    seeing the term makes the identifier 2 ** ``least_bits`` times likelier than it is in the corpus.
    They must be together in ``least_docs`` documents, near copies counted once.  A name needs only one:
    a term that is part of the e-mail address beside it.  One document without the address is then added
    to those with the term, so that a name seen twice, once without its address, stays.
    """
    total = docs.count()
    names = checkpointed(_names(docs, least_share).where(F.log2(F.lit(total) * least_share / F.col("together")) >= least_bits))
    people = identifiers.where("kind != 'secret'")  # no word can give a random string away
    company = _company(docs, people, total, least_share, least_bits, least_docs)
    candidates = names.select("term") if company is None else checkpointed(names.select("term").union(company[1].select("term")).distinct())
    candidate = _filter(candidates)
    if candidate is None:
        return None
    held = checkpointed(_held(docs, candidate))
    counted = _each(held).groupBy("term").agg(F.count("*").alias("docs")).join(names, "term")
    revealing = counted.where(F.col("together") >= least_share * (F.col("docs") + 1)).select("term")
    if company is not None:
        holders, terms, copies = company
        docs_with = _each(held.join(copies, "key", "left"), "origin").groupBy("term").agg(_spread().alias("docs"))
        rare = checkpointed(docs_with.join(terms, "term").where(F.col("docs") * least_share <= F.col("most")).select("term", "docs"))
        few = _filter(rare.select("term"))
        if few is not None:
            common = _with_docs(_each(held).where(few(F.col("term"))), rare)
            pairs = (common.join(holders, "key").where(F.col("docs") * least_share <= F.col("most")).join(copies, "key", "left")
                     .groupBy("term", "docs", "kind", "value", "known").agg(_spread().alias("together")))
            share = F.col("together") / F.col("docs")
            revealing = revealing.union(pairs.where((F.col("together") >= least_docs) & (share >= least_share)
                                                    & (F.log2(share * total / F.col("known")) >= least_bits)).select("term"))
    revealing = checkpointed(revealing.distinct())
    telling = _filter(revealing)
    if telling is None:
        return None
    places = checkpointed(_with_docs(_each(held).where(telling(F.col("term"))), revealing))
    concerned = _filter(places.select("key"))
    if concerned is None:
        return None
    pattern = F.concat(F.lit(_BEFORE), F.col("term"), F.lit(_AFTER))
    texts = docs.select("doc_id", text_key("text").alias("key"), "text").where(concerned(F.col("key"))).join(places, "key")
    gaps = texts.select("doc_id", "key", "term", F.transform(F.split(_outside(F.col("text")), pattern, -1), F.length).alias("gaps")).distinct()
    return (gaps.select("doc_id", "key", "term", F.posexplode(F.slice("gaps", F.lit(1), F.size("gaps") - 1)).alias("nth", "gap"))
            .withColumn("size", F.length("term")))


def private_spans(docs: DataFrame, **thresholds) -> DataFrame:
    """All personal data in the texts of ``docs`` (doc_id, text): doc_id, key, kind, value, start, size.

    Kinds are those of ``IDENTIFIERS``, and ``term`` for words that reveal an identifier by the
    thresholds of :func:`revealing_terms`.  Null and empty texts have none; equal rows count
    once; other columns are ignored.
    """
    identifiers = checkpointed(find_identifiers(docs))
    direct = identifiers.select("doc_id", "key", "kind", "value", "start", "size")
    terms = revealing_terms(docs, identifiers, **thresholds)
    if terms is None:
        return direct
    placed = _with_starts(terms.select("doc_id", "key", F.lit("term").alias("kind"), F.col("term").alias("what"), "nth", "gap", "size"))
    return direct.unionByName(placed.select("doc_id", "key", "kind", F.col("what").alias("value"), "start", "size"))


def without_private_data(docs: DataFrame, **thresholds) -> DataFrame:
    """``docs`` with each identifier replaced by its kind, as in [EMAIL], and revealing terms by [TERM].

    ``text`` and, if there is one, ``n_chars`` change; all other columns and the number of rows stay.
    """
    spans = private_spans(docs, **thresholds)
    terms = (spans.where("kind = 'term'").groupBy(F.col("doc_id").alias("its_id"), F.col("key").alias("its_key"))
             .agg(F.array_join(F.array_sort(F.collect_set("value")), "|").alias("terms")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("of"), text_key("text").alias("key"))
    rows = rows.join(terms, F.col("of").eqNullSafe(F.col("its_id")) & (F.col("key") == F.col("its_key")), "left").withColumn("text", F.col("row.text"))
    for kind in _REPLACED:
        found, gaps = _found(F.col("text"), kind)
        rows = rows.withColumn("found", found)
        mark = lambda m: F.when(m.isNotNull() & _holds(kind, m), f"[{kind.upper()}]").otherwise(m)
        rows = rows.withColumn("text", F.when(F.size("found") > 0, F.array_join(F.transform(
            gaps, lambda g, i: F.concat(g, F.coalesce(mark(F.get("found", i)), F.lit("")))), "")).otherwise(F.col("text")))
    marks = "|".join(IDENTIFIERS).upper()  # as just put in: no terms
    either = F.concat(F.lit(rf"{_BEFORE}(?!(?<=\[)(?-i:{marks})\])(?:"), "terms", F.lit(")" + _AFTER))
    text = F.when(F.col("terms").isNotNull(), F.regexp_replace("text", either, F.lit("[TERM]"))).otherwise(F.col("text"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return rows.withColumn("clean", text).select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def find_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document; ``base_sha256`` is over those of the first four kinds."""
    docs = documents(spark, folder).select("doc_id", "text")
    base_kinds = ["email", "ip", "card", "phone"]
    count = lambda kind: F.coalesce(f"n_{kind}", F.lit(0)).cast("long")
    ranks = {kind: i for i, kind in enumerate([*IDENTIFIERS, "term"])}
    rank = F.create_map(*[F.lit(x) for pair in ranks.items() for x in pair])[F.col("kind")]
    span = F.struct("start", rank.alias("rank"), "size", "kind")
    joined = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), (s["start"] + s["size"]).cast("string"))), ",")
    per_doc = private_spans(docs).groupBy(F.col("doc_id").alias("of"), F.col("key").alias("its")).agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in ranks], F.collect_list(span).alias("all"))
    rows = docs.select("doc_id", text_key("text").alias("key")).join(
        per_doc, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("its")), "left")
    base = F.coalesce(joined(F.filter("all", lambda s: s["rank"] < len(base_kinds))), F.lit(""))
    return rows.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in base_kinds],
                       F.sha2(base, 256).alias("base_sha256"), F.coalesce(joined(F.col("all")), F.lit("")).alias("spans"),
                       count("secret").alias("n_secret"), count("term").alias("n_term"),
                       F.coalesce(F.size("all"), F.lit(0)).cast("long").alias("n_spans"))
