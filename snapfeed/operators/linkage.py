"""Record linkage: which snapshot and feed records describe the same person.

Records from the snapshot and from the people feeds are reduced to
comparable attributes - a normalised name (lower case, accents folded,
punctuation and single-letter initials dropped), the phone number as digits,
and a normalised address - and each record emits *link keys* built from two
attributes at a time: name+phone, name+address and phone+address. Records
sharing a key are the same person; people are the connected groups of that
graph. So a record still links when one attribute differs (a moved address,
a new phone, a misspelt or re-cased name), and no pair of records is ever
materialised: a key shared by many records is one group of an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.functions.text import parse_integer
from snapfeed.operators.people import linked_groups
from snapfeed.session import materialize, new_work_path

# Accented letters and the plain letters they fold to, position by position.
ACCENTED = "áàâäãåāéèêëēíìîïīóòôöõøōúùûüūñçýÿ"
PLAIN = "aaaaaaaeeeeeiiiiiooooooouuuuuncyy"

# Placeholder text that stands for "unknown" and must never link records.
PLACEHOLDERS = ("unassigned", "unknown", "n a", "na", "none", "null")

# Common street-type words and their short forms.
STREET_WORDS = {"street": "st", "road": "rd", "avenue": "ave", "drive": "dr", "court": "ct", "terrace": "ter"}


def fold(c: Column) -> Column:
    return F.translate(F.lower(c), ACCENTED, PLAIN)


def normalized_person_name(c: Column) -> Column:
    """Lower-case, accent-folded name without punctuation or one-letter initials.

    Placeholder or empty results come out as ''; see :func:`informative`.
    """
    letters = F.regexp_replace(fold(c), r"[^a-z ]+", " ")
    no_initials = F.regexp_replace(letters, r"(^| )[a-z](?= |$)", " ")
    return F.trim(F.regexp_replace(no_initials, r" +", " "))


def normalized_address(c: Column) -> Column:
    """Lower-case, accent-folded address with short street-type words."""
    text = F.regexp_replace(fold(c), r"[^a-z0-9 ]+", " ")
    for long, short in STREET_WORDS.items():
        text = F.regexp_replace(text, rf"\b{long}\b", short)
    return F.trim(F.regexp_replace(text, r" +", " "))


def informative(name: str) -> Column:
    """NULL for an empty or placeholder normalised value."""
    c = F.col(name)
    return F.when((c != "") & ~c.isin(*PLACEHOLDERS), c)


def phone_digits(c: Column) -> Column:
    """Digits of a phone number; NULL when fewer than seven."""
    d = F.regexp_replace(c.cast("string"), r"[^0-9]", "")
    return F.when(F.length(d) >= 7, d)


def sounds_like(name: Column) -> Column:
    """The Soundex codes of a name's parts in fixed order: equal for most misspellings of one name."""
    return F.array_join(F.array_sort(F.transform(F.split(name, " "), F.soundex)), " ")


def digest(*parts: Column) -> Column:
    """16 bytes that stand for a text in shuffles and comparisons."""
    return F.unhex(F.md5(F.concat_ws("|", *parts)))


def link_keys() -> Column:
    """The digests of a record's link keys: two agreeing attributes make a key."""
    n, p, a = F.col("n_name"), F.col("n_phone"), F.col("n_address")
    keys = F.array(
        F.when(n.isNotNull() & p.isNotNull(), digest(F.lit("np"), n, p)),
        F.when(n.isNotNull() & a.isNotNull(), digest(F.lit("na"), n, a)),
        # People who share a home share phone and address: their names must sound alike too.
        F.when(n.isNotNull() & p.isNotNull() & a.isNotNull(), digest(F.lit("pa"), sounds_like(n), p, a)),
    )
    return F.filter(keys, lambda k: k.isNotNull())


def normalize_records(records: DataFrame) -> DataFrame:
    """Add n_name, n_phone and n_address to (source, record_ref, name, phone, address)."""
    staged = records.select(
        "*",
        normalized_person_name(F.col("name")).alias("n_name"),
        phone_digits(F.col("phone")).alias("n_phone"),
        normalized_address(F.col("address")).alias("n_address"),
    )
    return staged.withColumns({"n_name": informative("n_name"), "n_address": informative("n_address")})


def link_records(records: DataFrame) -> DataFrame:
    """One row per record with the person (entity) it belongs to.

    ``records`` has source, record_ref (unique), name, phone, address. Output
    adds entity (the smallest record_ref of the group), entity_records and
    entity_sources (the distinct sources in the group). Other columns are kept.

    Records that agree in all attributes are one node of the key graph. The texts
    are read twice instead of being stored, and move only once, to meet their entity.
    """
    other = [c for c in records.columns if c not in ("source", "record_ref", "name", "phone", "address")]
    norm = normalize_records(records)
    attributes = ["n_name", "n_phone", "n_address"]
    # Without a key a record is a node by itself.
    keyless = F.col("n_name").isNull() | (F.col("n_phone").isNull() & F.col("n_address").isNull())
    norm = norm.withColumn("alone", F.when(keyless, F.col("record_ref")))
    node = F.when(F.col("alone").isNull(), digest(F.lit("="), *[F.coalesce(c, F.lit("")) for c in attributes])).otherwise(digest(F.lit("alone"), F.col("alone")))
    agreeing = norm.select("source", "record_ref", "alone", *[F.when(~keyless, F.col(c)).alias(c) for c in attributes])
    path = new_work_path(norm.sparkSession, "linkage")
    agreeing.groupBy("alone", *attributes).agg(
        F.min("record_ref").alias("first"), F.count(F.lit(1)).alias("records"), F.collect_set("source").alias("sources")
    ).select(
        # Numbers take less room than digests wherever nodes are compared.
        F.monotonically_increasing_id().alias("id"), node.alias("node"), link_keys().alias("keys"), "first", "records", "sources"
    ).write.parquet(path)
    nodes = norm.sparkSession.read.parquet(path)
    labels = materialize(linked_groups(nodes.select(F.col("id").alias("node"), F.explode("keys").alias("key")))).withColumnRenamed("node", "id")
    people = nodes.join(labels, "id").groupBy("label").agg(
        F.min("first").alias("entity"), F.sum("records").alias("entity_records"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources")))).alias("entity_sources"),
    )
    linked = nodes.select("id", "node").join(labels, "id").join(people, "label").select("node", "entity", "entity_records", "entity_sources")
    # Other records that agree are a person too; the rest are one each, which needs no look-up.
    agreed = nodes.where("records > 1").join(labels, "id", "left_anti").select("node", F.col("first").alias("entity"), F.col("records").alias("entity_records"), F.array_sort("sources").alias("entity_sources"))
    # Every record has its node; a left join spares testing that for NULL, which would normalise the texts once more.
    return norm.withColumn("node", node).join(linked.unionByName(agreed), "node", "left").select(
        "source", "record_ref", "name", "phone", "address", F.coalesce("entity", "record_ref").alias("entity"),
        F.coalesce("entity_records", F.lit(1)).alias("entity_records"),
        F.coalesce("entity_sources", F.array_compact(F.array("source"))).alias("entity_sources"), *other
    )


def master_records(linked: DataFrame) -> DataFrame:
    """One record for each person: the name, phone number and address that most of their records carry.

    ``linked`` is the output of :func:`link_records` with a column ``copies``, how
    often each record occurs. Equally frequent values go to the smallest. Records
    without a name, or with a placeholder for one, name nobody and are left out;
    so is a placeholder address.
    """
    said = lambda c: F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    named = linked.where(F.col("name").isNotNull() & ~said("name").isin("", "UNASSIGNED"))
    number = parse_integer("phone", "bigint")
    address = F.when(said("address") != "UNKNOWN", F.col("address"))
    value = lambda kind, text, n: F.struct(F.lit(kind).alias("kind"), n.cast("bigint").alias("number"), text.cast("string").alias("text"))
    none = F.lit(None)
    values = F.explode(F.array(value("name", F.col("name"), none), value("phone", none, number), value("address", address, none)))
    # Equal values of a person collapse first; every record has one name, so names also count the records and carry the label.
    cast = named.select("entity", "copies", values.alias("v")).where("v.kind = 'name' OR v.number IS NOT NULL OR v.text IS NOT NULL")
    person = digest(F.col("entity")).alias("person")
    label = F.when(F.col("v.kind") == "name", F.col("entity")).alias("entity")
    votes = cast.select(person, label, "copies", "v").groupBy("person", "entity", "v").agg(F.sum("copies").alias("n"))
    given = F.coalesce(F.col("v.text"), F.col("v.number").cast("string")).isNotNull()
    best = lambda kind: F.min_by("v", F.when(given & (F.col("v.kind") == kind), F.struct(-F.col("n"), F.col("v.number"), F.col("v.text"))))
    chosen = votes.groupBy("person").agg(
        F.max("entity").alias("entity"), best("name").alias("name"), best("phone").alias("phone"), best("address").alias("address"),
        F.sum(F.when(F.col("v.kind") == "name", F.col("n"))).alias("records"),
    )
    return chosen.select(
        F.col("entity").alias("person"), F.col("name.text").alias("name"), F.col("phone.number").alias("phone_num"),
        F.col("address.text").alias("address"), "records",
    )
