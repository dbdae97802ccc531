"""Login signature and age checks."""

import datetime as dt
import hashlib
import hmac
from urllib.parse import quote

from wagerlens.operators.logins import audit_logins, login_secret

# A signing token and login strings made up for the test.
TOKEN = "fixture-token"
VALID = ("auth_date=1704067200&query_id=q1&user=%7B%22id%22%3A7%2C%22first_name%22%3A%22Test+User%22%7D"
         "&hash=deb3de0638bf4fa72aa0bdfc0ef3597c59a206e3484bd3371c0aa083a5521bdf")


def _sign(pairs):
    check = "\n".join(f"{k}={v}" for k, v in sorted(pairs))
    return hmac.new(login_secret(TOKEN), check.encode(), hashlib.sha256).hexdigest()


def _at(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def test_fixed_login_passes_then_expires(spark):
    df = spark.createDataFrame([(1, _at(1704153600), VALID), (2, _at(1704153601), VALID)],
                               "seq bigint, ts timestamp, init_data string")
    got = {r.seq: (r.status, r.user_id) for r in audit_logins(df, TOKEN).collect()}
    assert got == {1: ("ok", 7), 2: ("expired", None)}


def test_statuses(spark):
    no_user = [("auth_date", "1704067200"), ("query_id", "q2")]
    no_user_str = "&".join(f"{k}={v}" for k, v in no_user) + "&hash=" + _sign(no_user)
    future = [("auth_date", "1804067200"), ("user", '{"id":9}')]
    future_str = f"user={quote(future[1][1])}&auth_date=1804067200&hash={_sign(future)}"
    cases = [
        (1, None, "missing"), (2, "", "missing"),
        (3, VALID.replace("hash=deb3", "hash=aaaa"), "bad_signature"),
        (4, VALID.split("&hash=")[0], "bad_signature"),
        (5, VALID.replace("query_id=q1", "query_id=%ZZ"), "bad_signature"),
        (6, no_user_str, "no_user"),
        (7, future_str, "ok"),
        (8, VALID.replace("hash=deb3", "hash=DEB3"), "bad_signature"),
    ]
    df = spark.createDataFrame([(s, _at(1704100000), d) for s, d, _ in cases],
                               "seq bigint, ts timestamp, init_data string")
    got = {r.seq: r.status for r in audit_logins(df, TOKEN).collect()}
    assert got == {s: st for s, _, st in cases}


def test_token_stays_out_of_plans(spark):
    df = spark.createDataFrame([(1, _at(1704153600), VALID)], "seq bigint, ts timestamp, init_data string")
    plan = audit_logins(df, TOKEN)._jdf.queryExecution().toString()
    assert TOKEN not in plan and login_secret(TOKEN).hex() not in plan.lower()


def test_sessions_group_repeated_strings(spark):
    from wagerlens.operators.logins import login_sessions
    other = [("auth_date", "1704100000"), ("user", '{"id":8}')]
    other_str = f"auth_date=1704100000&user={quote(other[1][1])}&hash={_sign(other)}"
    df = spark.createDataFrame([
        (1, _at(1704070000), VALID), (2, _at(1704080000), VALID), (3, _at(1704160000), VALID),
        (4, _at(1704100500), other_str), (5, _at(1704100600), VALID.replace("hash=deb3", "hash=0000")),
    ], "seq bigint, ts timestamp, init_data string")
    got = {r.user_id: r for r in login_sessions(df, TOKEN).collect()}
    assert set(got) == {7, 8}
    assert (got[7].logins, got[7].after_expiry, got[7].first_seen, got[7].last_seen) == \
        (3, 1, _at(1704070000), _at(1704160000))
    assert got[7].signed_at == _at(1704067200)
    assert (got[8].logins, got[8].after_expiry) == (1, 0)


def test_strings_seen_only_after_expiry_form_sessions(spark):
    """Made-up logins, signed with the test token."""
    from wagerlens.operators.logins import login_sessions
    pairs = [("auth_date", "1704067200"), ("user", '{"id":9}')]
    text = f"auth_date=1704067200&user={quote(pairs[1][1])}&hash={_sign(pairs)}"
    df = spark.createDataFrame([(1, _at(1704160000), text)], "seq bigint, ts timestamp, init_data string")
    assert [(r.user_id, r.logins, r.after_expiry) for r in login_sessions(df, TOKEN).collect()] == [(9, 1, 1)]
