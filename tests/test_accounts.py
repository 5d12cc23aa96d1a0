"""Accounts jobs on small made-up logs, checked against hand-worked outcomes."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hirelake.operators import accounts
from tests.events import at, event, events_df, table


def _users(spark):
    return table(spark, "users", [
        {"id": "u1", "email": "taken@x.test", "role": "candidate", "status": "active",
         "email_verified": False, "phone_verified": False, "created_at": at(0),
         "updated_at": at(0)},
        {"id": "u2", "email": "gone@x.test", "role": "candidate", "status": "suspended",
         "email_verified": False, "phone_verified": False, "created_at": at(0),
         "updated_at": at(0)},
    ])


def test_signup_reasons(spark):
    rows = [
        event(1, "signup", body={"email": " New@X.test", "password": "Secret123"}),
        event(2, "signup", body={"email": "new@x.test", "password": "Secret123"}),
        event(3, "signup", body={"email": "TAKEN@x.test ", "password": "weak", "role": "admin"}),
        event(4, "signup", body={"email": "no-at.test", "role": "Candidate"}),
        event(5, "signup", body={"email": "b@y.test", "password": "lowerUPPER1",
                                 "role": "employer"}),
    ]
    screened, new_users = accounts.screen(_users(spark), events_df(spark, rows))
    got = {r["seq"]: (r["email"], r["role"], r["accepted"], r["reasons"])
           for r in screened.collect()}
    assert got[1] == ("new@x.test", "candidate", True, [])
    assert got[2] == ("new@x.test", "candidate", False, ["taken"])
    assert got[3] == ("taken@x.test", "admin", False, ["bad_role", "weak_password", "taken"])
    assert got[4] == ("no-at.test", "Candidate", False, ["bad_email", "bad_role"])
    assert got[5][2] is True
    assert sorted(r["email"] for r in new_users.collect()) == ["b@y.test", "new@x.test"]


def test_identity_waterfall(spark):
    rows = [
        event(1, "oauth_login", body={"provider": "g", "provider_id": "1",
                                      "email": "taken@x.test", "name": "A B"}),
        event(2, "oauth_login", body={"provider": "g", "provider_id": "1",
                                      "email": "other@x.test"}),
        event(3, "oauth_login", body={"provider": "g", "provider_id": "2", "email": "n@x.test",
                                      "name": "Mira Tolan Vey", "role": "admin"}),
        event(4, "oauth_login", body={"provider": "l", "provider_id": "9", "email": "n@x.test",
                                      "name": "Mira"}),
        event(5, "oauth_login", body={"provider": "l", "provider_id": "8", "name": "No Mail"}),
        event(6, "oauth_login", body={"provider": "l", "provider_id": "7", "email": "solo@x.test",
                                      "name": "Solo"}),
    ]
    resolved, rejects = accounts.resolve(_users(spark), events_df(spark, rows))
    got = {r["seq"]: (r["outcome"], r["first_name"], r["last_name"], r["role"])
           for r in resolved.collect()}
    assert got == {1: ("linked", None, None, None), 2: ("known", None, None, None),
                   3: ("created", "Mira", "Tolan Vey", "candidate"),
                   4: ("linked", None, None, None), 6: ("created", "Solo", "", "candidate")}
    assert [r["seq"] for r in rejects.collect()] == [5]


def test_links_name_their_user(spark):
    rows = [event(i, "oauth_login", body={"provider": p, "provider_id": str(i), "email": e, "name": "N"})
            for i, p, e in [(1, "g", "old@x.test"), (2, "g", "new@x.test"), (3, "l", "new@x.test"),
                            (4, "g", "sure@x.test")]]
    users = spark.createDataFrame([("u1", "old@x.test", False), ("u2", "sure@x.test", True),
                                   ("u3", "idle@x.test", False)], "id string, email string, email_verified boolean")
    resolved, _ = accounts.resolve(users, events_df(spark, rows))
    new_users, links, verified = accounts.link_accounts(users, resolved)
    new_id = new_users.first()["id"]
    assert {(r["provider_id"], r["user_id"]) for r in links.collect()} == {
        ("1", "u1"), ("2", new_id), ("3", new_id), ("4", "u2")}
    assert [tuple(r) for r in verified.collect()] == [("u1", "old@x.test", True)]


def test_code_attempts_replay(spark):
    exp = at(10).isoformat() + "+00:00"
    rows = [
        event(1, "otp_issued", body={"email": "a@x.test", "type": "email_verification",
                                     "code": "111111", "expires_at": exp}),
        event(2, "otp_issued", body={"email": "a@x.test", "type": "email_verification",
                                     "code": "222222", "expires_at": exp}),
        event(3, "otp_attempt", body={"email": "a@x.test", "type": "email_verification",
                                      "otp": "1234"}),
        event(4, "otp_attempt", body={"email": "a@x.test", "type": "email_verification",
                                      "otp": "111111"}),
        event(5, "otp_attempt", body={"email": "a@x.test", "type": "email_verification",
                                      "otp": "222222"}),
        # The older code is exposed once the newest is used.
        event(6, "otp_attempt", body={"email": "a@x.test", "type": "email_verification",
                                      "otp": "111111"}),
        event(7, "otp_attempt", body={"email": "a@x.test", "type": "email_verification",
                                      "otp": "111111"}),
        event(8, "otp_issued", body={"email": "a@x.test", "type": "password_reset",
                                     "code": "333333", "expires_at": exp}),
        event(9, "otp_issued", body={"email": "a@x.test", "type": "password_reset",
                                     "code": "444444", "expires_at": exp}),
        event(10, "otp_attempt", body={"email": "a@x.test", "type": "password_reset",
                                       "otp": "444444"}),
        # The earlier reset code was voided by the newer one.
        event(11, "otp_attempt", body={"email": "a@x.test", "type": "password_reset",
                                       "otp": "333333"}),
        event(12, "otp_issued", body={"email": "b@x.test", "type": "phone_verification",
                                      "code": "555555", "expires_at": exp}),
        event(13, "otp_attempt", body={"email": "b@x.test", "type": "phone_verification",
                                       "otp": "555555"}, minutes=10.5),
    ]
    got = {r["seq"]: r["outcome"] for r in accounts.audit_codes(events_df(spark, rows)).collect()}
    assert got == {3: "malformed", 4: "invalid", 5: "ok", 6: "ok", 7: "not_found", 10: "ok",
                   11: "not_found", 13: "expired"}


def test_token_status(spark):
    users = _users(spark)
    exp = at(60 * 24 * 7).isoformat() + "+00:00"
    rows = [
        event(1, "token_issued", "u1", body={"token_hash": "h1", "expires_at": exp}),
        event(2, "token_issued", "u1", body={"token_hash": "h2", "expires_at": exp}),
        event(3, "token_issued", "u2", body={"token_hash": "h3", "expires_at": exp}),
        event(4, "token_revoked", "u1", body={"token_hash": "h1", "kind": "logout"}),
        event(5, "token_issued", "u1", body={"token_hash": "h4", "expires_at": exp}),
        event(6, "token_revoked", "u1", body={"token_hash": "zz", "kind": "password_reset"}),
        event(7, "token_issued", "u1", body={"token_hash": "h5", "expires_at": exp}),
        event(8, "token_revoked", "u1", body={"token_hash": "h5", "kind": "rotate"},
              minutes=60 * 24),
    ]
    from pyspark.sql import functions as F
    states = accounts.token_states(events_df(spark, rows), users,
                                   F.lit(at(60)).cast("timestamp"))
    got = {r["token_hash"]: r["usable"] for r in states.collect()}
    # h1 revoked; h2, h4 voided by the reset; h3's user is suspended; h5's
    # revocation arrives after the instant asked about.
    assert got == {"h1": False, "h2": False, "h3": False, "h4": False, "h5": True}


def sequential_codes(rows):
    """Plain model: one stack of unused codes per (email, type), replayed in seq order."""
    stacks, out = {}, {}
    for seq, received, _, kind, _, _, _, body in sorted(rows, key=lambda r: r[0]):
        key = (body.get("email"), body.get("type"))
        stack = stacks.setdefault(key, [])
        if kind == "otp_issued":
            if key[1] == "password_reset":
                stack.clear()
            stack.append((body["code"], dt.datetime.fromisoformat(body["expires_at"])
                          .replace(tzinfo=None)))
            continue
        otp = body.get("otp") or ""
        if len(otp) != 6 or not otp.isdigit():
            out[seq] = "malformed"
        elif not stack:
            out[seq] = "not_found"
        elif received > stack[-1][1]:
            out[seq] = "expired"
        elif otp != stack[-1][0]:
            out[seq] = "invalid"
        else:
            out[seq] = "ok"
            stack.pop()
    return out


code_events = st.lists(st.tuples(
    st.sampled_from(["otp_issued", "otp_attempt"]),
    st.sampled_from(["a@x.test", "b@x.test"]),
    st.sampled_from(["email_verification", "password_reset"]),
    st.sampled_from(["111111", "222222", "333333", "12ab56"]),
    st.integers(min_value=1, max_value=30)), max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ops=code_events)
def test_code_audit_equals_sequential_model(spark, ops):
    rows = []
    for i, (kind, email, typ, code, life) in enumerate(ops, 1):
        if kind == "otp_issued":
            body = {"email": email, "type": typ, "code": code,
                    "expires_at": at(i + life).isoformat() + "+00:00"}
        else:
            body = {"email": email, "type": typ, "otp": code}
        rows.append(event(i, kind, body=body))
    got = {r["seq"]: r["outcome"] for r in accounts.audit_codes(events_df(spark, rows)).collect()}
    assert got == sequential_codes(rows)
