"""Recognise one person behind several customer ids, guest sales and spellings of contact data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_CONFIG, SalesConfig
from tallyspark.functions import strip
from tallyspark.operators.components import connected_components
from tallyspark.session import shared_dir

EMAIL_KEY, PHONE_KEY = "email_key", "phone_key"
CONTACT_KEYS = (EMAIL_KEY, PHONE_KEY)
PHONE_DIGITS = 10


def _keyed(value: Column, salt: str) -> Column:
    """Keyed digest of contact data; 128 bits, so that two people never meet by chance. Null stays null."""
    if not salt:
        raise ValueError("a non-empty salt is required for contact keys")
    return F.substring(F.sha2(F.concat(value, F.lit("_"), F.lit(salt)), 256), 1, 32)


def with_contact_keys(sales: DataFrame, salt: str) -> DataFrame:
    """Add ``email_key`` and ``phone_key``, which are equal where e-mail or phone mean the same.

    E-mails count without outer white space and in lower case, phones by their last ten digits. Blank
    e-mails and phones with fewer digits give null. The keys need the salt, so they can't be looked up
    in a list of all phone numbers.
    """
    email = F.lower(strip("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    return sales.withColumns({
        EMAIL_KEY: F.when(email != "", _keyed(email, salt)),
        PHONE_KEY: F.when(F.length(digits) >= PHONE_DIGITS, _keyed(F.right(digits, F.lit(PHONE_DIGITS)), salt)),
    })


def customer_identities(sales: DataFrame, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Total the purchases of every person behind ``sales`` (curated rows with contact keys).

    Two sales belong to one person if they share a customer id, an e-mail or a phone, directly or
    through other sales; a sale that shares nothing is a person of its own.

    Sales with the same id, e-mail and phone are first added up to one profile, so a busy customer
    counts once from there on. Each profile is linked to the first profile of everything it shares,
    which gives a star instead of all pairs, and the connected profiles are added up again.
    """
    sharable = [F.col("customer_id").cast("string"), *map(F.col, CONTACT_KEYS)]
    shared_dir(sales.sparkSession)
    alone = F.when(F.coalesce(*sharable).isNull(), F.col("transaction_id"))
    profiles = sales.groupBy("customer_id", *CONTACT_KEYS, alone.alias("alone")).agg(
        F.min("transaction_id").alias("profile"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("revenue").cast(config.money_type)).alias("revenue"),
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
    ).drop("alone").checkpoint()
    kinds = F.array(*(F.struct(F.lit(i).alias("kind"), key.alias("key")) for i, key in enumerate(sharable)))
    shared = profiles.select("profile", F.inline(kinds)).where("key IS NOT NULL")
    first = shared.groupBy("kind", "key").agg(F.min("profile").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = shared.join(first, ["kind", "key"]).select(F.col("profile").alias("a"), "b")
    people = profiles.join(connected_components(links).withColumnRenamed("node", "profile"), "profile", "left")
    return people.groupBy(F.coalesce("component_id", "profile").alias("person_id")).agg(
        F.count_distinct("customer_id").alias("customer_ids"),
        F.sum("transactions").alias("transactions"),
        F.sum(F.when(F.col("customer_id").isNull(), F.col("transactions")).otherwise(0)).alias("guest_transactions"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.to_date(F.min("first")).alias("first_purchase"),
        F.to_date(F.max("last")).alias("last_purchase"),
    )
