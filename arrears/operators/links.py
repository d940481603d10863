"""Records of one person, found despite missing or mistyped national ids.

Records with the same national id are one person. So are records with the same
name and a shared phone or e-mail, if an id is missing or the two ids differ by one
typing error. Nothing is compared pair by pair: ids that differ in one character
are equal once that character is masked, and ids with two neighbours swapped are
equal once these are sorted, so a group on name, contact and such a key holds the
records that belong together. Each group is linked to its first member only.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.text import ustrip_or_null
from arrears.session import new_run_folder
from arrears.sources.feeds import Feeds, customer_feeds


@cache
def _accented() -> tuple[str, str]:
    """Every letter that Unicode writes as a base letter with marks, and its base letter; đ has no such form."""
    parts = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in range(0xC0, 0x10000) if not 0xD800 <= c < 0xE000}
    letters = {c: p[0] for c, p in parts.items() if len(p) > 1 and all(unicodedata.combining(mark) for mark in p[1:])}
    letters |= {"đ": "d", "Đ": "D"}
    return "".join(letters), "".join(letters.values())


def plain_name(name: Column) -> Column:
    """A name without case, diacritics and repeated white space; null if empty."""
    bare = F.regexp_replace(F.translate(name, *_accented()), r"\p{Mn}", "")
    return ustrip_or_null(F.regexp_replace(F.lower(bare), r"(?U)\s+", " "))


def typing_keys(number: Column) -> Column:
    """Keys that a text shares with each text that differs in one replaced character or two swapped neighbours."""
    def masked(i: Column) -> Column:
        return F.concat(F.lit("1:"), F.substring(number, F.lit(1), i - 1), F.lit("\0"), F.substring(number, i + 1, F.length(number)))

    def sorted_pair(i: Column) -> Column:
        a, b = F.substring(number, i, F.lit(1)), F.substring(number, i + 1, F.lit(1))
        return F.concat(F.lit("2:"), i.cast("string"), F.lit(":"), F.substring(number, F.lit(1), i - 1), F.least(a, b),
                        F.greatest(a, b), F.substring(number, i + 2, F.length(number)))

    places = F.sequence(F.lit(1), F.length(number))
    return F.concat(F.transform(places, masked), F.transform(F.slice(places, 1, F.length(number) - 1), sorted_pair))


def _stored(frame: DataFrame, label: str) -> DataFrame:
    path = new_run_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected(edges: DataFrame) -> DataFrame:
    """(node, first): each node of the edges (a, b) with the smallest node that it is connected to.

    Every round links each node's larger neighbours to its smallest one, then each
    node and its smaller neighbours to the smallest of them, until only stars are
    left. The number of rounds grows with the logarithm of the longest chain.
    """
    edges = _stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _stored(lowest.withColumnRenamed("low", "b").unionByName(smaller).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("first"))
        before = now


def person_records(feeds: Feeds) -> DataFrame:
    """Customer records of both systems, once each, with comparable names and contacts."""
    return customer_feeds(feeds).select(
        "source", "source_id", F.concat_ws(":", "source", "source_id").alias("record"), "national_id",
        plain_name(F.col("full_name")).alias("name"), ustrip_or_null("phone").alias("phone"),
        F.lower(ustrip_or_null("email")).alias("email")).dropDuplicates(["record"])


def link_persons(records: DataFrame) -> DataFrame:
    """(source, source_id, person, n_records, n_ids): the person that each record belongs to.

    ``person`` is the person's smallest record name, n_ids the number of different
    national ids among the person's records.
    """
    first_of_id = records.where("national_id is not null").groupBy("national_id").agg(F.min("record").alias("first"))
    # From here on a node stands for all records with one national id, or for one record without.
    nodes = _stored(records.join(first_of_id, "national_id", "left").withColumn("node", F.coalesce("first", "record")).drop("first"),
                    "person-records")
    contacts = nodes.where("name is not null").select(
        "node", "national_id", "name", F.explode(F.array(F.concat(F.lit("phone:"), "phone"), F.concat(F.lit("email:"), "email"))).alias("contact")) \
        .where("contact is not null").distinct()
    shared = contacts.groupBy("name", "contact").agg(
        F.min("node").alias("first"), F.count_if(F.col("national_id").isNull()).alias("unknown"), F.count("*").alias("n")).where("n > 1")
    # One record without an id belongs to everybody with its name and contact, and so connects them all.
    open_groups = contacts.join(shared.where("unknown > 0"), ["name", "contact"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    mistyped = contacts.join(shared.where("unknown = 0").select("name", "contact"), ["name", "contact"]) \
        .withColumn("key", F.explode(typing_keys(F.col("national_id"))))
    first_of_key = mistyped.groupBy("name", "contact", "key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("last > b")
    close = mistyped.join(first_of_key, ["name", "contact", "key"]).select(F.col("node").alias("a"), "b")
    people = connected(open_groups.unionByName(close))
    named = _stored(nodes.join(people, "node", "left").withColumn("person", F.coalesce("first", "node"))
                    .select("source", "source_id", "national_id", "person"), "persons")
    sizes = named.groupBy("person").agg(F.count("*").alias("n_records"), F.count_distinct("national_id").alias("n_ids"))
    return named.join(sizes, "person").select("source", "source_id", "person", "n_records", "n_ids")
