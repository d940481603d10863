"""Every way to reach a customer, from all registrations in both systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.text import ustrip_or_null
from arrears.operators.dimensions import dim_customer
from arrears.sources.feeds import Feeds


def _contacts(people: DataFrame, phone: str, email: str, loan_id: str | None = None, card_id: str | None = None) -> DataFrame:
    """A row per person record and contact; without an id column, the contacts are the current ones."""
    kinds = {"phone": ustrip_or_null(phone), "email": F.lower(ustrip_or_null(email)), "address": ustrip_or_null("address")}
    contact = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("contact")) for k, v in kinds.items()]))
    return people.select(
        ustrip_or_null("national_id").alias("national_id"),
        (F.col(loan_id) if loan_id else F.lit(None).cast("long")).alias("loan_id"),
        (F.col(card_id) if card_id else F.lit(None).cast("long")).alias("card_id"), contact.alias("c")) \
        .select("national_id", "loan_id", "card_id", "c.*").where(F.col("contact").isNotNull())


def alternate_contacts(feeds: Feeds, customers: DataFrame) -> DataFrame:
    """Phones, e-mails and addresses known for ``customers`` (their national_id), one row for each.

    Values are stripped and e-mails lower-cased. ``is_current`` marks what the
    customer dimension holds.
    """
    known = (_contacts(feeds.cb_customer, "phone", "email", loan_id="customer_id")
             .unionByName(_contacts(feeds.cc_user, "mobile_number", "email_address", card_id="cc_user_id"))
             .unionByName(_contacts(dim_customer(feeds), "phone", "email")))
    current = F.col("loan_id").isNull() & F.col("card_id").isNull()
    return known.join(customers.select("national_id").distinct(), "national_id", "left_semi") \
        .groupBy("national_id", "kind", "contact").agg(
            (F.count_distinct("loan_id") + F.count_distinct("card_id")).alias("n_records"),
            (F.count("loan_id") > 0).alias("in_loan"), (F.count("card_id") > 0).alias("in_card"),
            F.bool_or(current).alias("is_current"))
