"""Signed mini-app logins: signature and age checks over a login log."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

MAX_AGE_SECONDS = 86400
LOGIN_STATUSES = ("missing", "bad_signature", "expired", "no_user", "ok")


def login_secret(token: str) -> bytes:
    """The signing secret: HMAC-SHA256 keyed by ``WebAppData`` over the bot token."""
    return hmac.new(b"WebAppData", token.encode("utf-8"), hashlib.sha256).digest()


def _signer(secret: bytes):
    """An Arrow-batched function signing check strings with ``secret``.

    The secret lives only in the function's closure, so it never appears in a
    query plan, a log line or an error message.
    """
    @pandas_udf("string")
    def sign(check: pd.Series) -> pd.Series:
        return check.map(lambda s: None if s is None else
                         hmac.new(secret, s.encode("utf-8"), hashlib.sha256).hexdigest())
    return sign


def _pairs(init_data: Column) -> Column:
    """Decoded ``(k, v, i)`` pairs of a URL-encoded query string, in order.

    A segment without ``=`` is a key with an empty value; empty segments are
    skipped; ``+`` decodes to a space.  Undecodable text gives a null field.
    """
    segments = F.filter(F.split(init_data, "&"), lambda s: s != "")
    return F.transform(segments, lambda s, i: F.struct(
        F.try_url_decode(F.substring_index(s, "=", 1)).alias("k"),
        F.try_url_decode(F.when(F.instr(s, "=") > 0, F.substr(s, F.instr(s, "=") + 1))
                         .otherwise(F.lit(""))).alias("v"),
        i.alias("i"),
        (F.try_url_decode(F.substring_index(s, "=", 1)).isNull()
         | (F.instr(s, "=") > 0) & F.try_url_decode(F.substr(s, F.instr(s, "=") + 1)).isNull()).alias("bad")))


def audit_logins(logins: DataFrame, token: str) -> DataFrame:
    """Classify each login string: missing, bad_signature, expired, no_user or ok.

    The check string joins ``k=v`` of every pair except ``hash``, sorted by key
    bytes (equal keys keep their order), with newlines; it must be signed with
    the secret derived from ``token``.  Logins older than a day are expired;
    future dates pass.  ``user_id`` is the id in the ``user`` JSON of ok rows.
    """
    sign = _signer(login_secret(token))
    pairs = _pairs(F.col("init_data"))
    others = F.filter(F.col("__pairs"), lambda p: p.getField("k") != "hash")
    check = F.array_join(F.transform(F.array_sort(F.transform(others, lambda p: F.struct(
        p.getField("k").alias("k"), p.getField("i").alias("i"), p.getField("v").alias("v")))),
        lambda p: F.concat(p.getField("k"), F.lit("="), p.getField("v"))), "\n")

    def first_value(key: str) -> Column:
        return F.get(F.filter(F.col("__pairs"), lambda p: p.getField("k") == key), 0).getField("v")

    staged = (logins.withColumn("__pairs", F.when(F.coalesce(F.col("init_data"), F.lit("")) != "", pairs))
              .withColumn("__hash", first_value("hash"))
              .withColumn("__user", first_value("user"))
              .withColumn("__auth", F.coalesce(first_value("auth_date").try_cast("bigint"), F.lit(0)))
              .withColumn("__bad", F.exists(F.col("__pairs"), lambda p: p.getField("bad")))
              .withColumn("__check", F.when(~F.col("__bad") & F.col("__hash").isNotNull(), check)))
    staged = staged.withColumn("__expected", sign(F.col("__check")))
    has_user = F.exists(F.col("__pairs"), lambda p: p.getField("k") == "user")
    status = (F.when(F.col("__pairs").isNull(), F.lit("missing"))
              .when(F.col("__bad") | F.col("__hash").isNull()
                    | ~F.coalesce(F.col("__hash") == F.col("__expected"), F.lit(False)), F.lit("bad_signature"))
              .when(F.unix_seconds(F.col("ts")) - F.col("__auth") > MAX_AGE_SECONDS, F.lit("expired"))
              .when(~has_user, F.lit("no_user"))
              .otherwise(F.lit("ok")))
    user_id = F.from_json(F.col("__user"), "id bigint").getField("id")
    return staged.select("seq", status.alias("status"),
                         F.when(status == "ok", user_id).alias("user_id"))


def login_sessions(logins: DataFrame, token: str) -> DataFrame:
    """Sessions rebuilt from repeated signed login strings.

    A mini-app sends the same signed string for the whole session, so the
    validly signed arrivals of one string for one user form a session: first
    and last arrival, number of arrivals, the signed time, and how many
    arrivals came after the signature had expired (more than a day old).
    Strings that name no user form no session.
    """
    audited = audit_logins(logins, token).select("seq", "status", "user_id")
    signed = (logins.select("seq", "ts", "init_data").join(audited, "seq")
              .filter(F.col("status").isin("ok", "expired") & F.col("init_data").isNotNull()))
    pairs = F.filter(F.split(F.col("init_data"), "&"), lambda p: F.startswith(p, F.lit("auth_date=")))
    auth = F.coalesce(F.substr(F.get(pairs, 0), F.lit(11)).try_cast("bigint"), F.lit(0))
    named = F.get(F.filter(_pairs(F.col("init_data")), lambda p: p.getField("k") == "user"), 0).getField("v")
    return (signed.withColumn("__user", F.from_json(named, "id bigint").getField("id"))
            .filter(F.col("__user").isNotNull())
            .withColumn("__auth", auth)
            .groupBy(F.col("__user").alias("user_id"), F.sha2(F.col("init_data"), 256).alias("session"))
            .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("logins"),
                 F.timestamp_seconds(F.max("__auth")).alias("signed_at"),
                 F.count_if(F.col("status") == "expired").alias("after_expiry")))
