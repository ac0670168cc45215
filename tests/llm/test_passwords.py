"""Passwords of any form; all credentials are made up for the test."""

from sharesync.llm import secrets


def test_assigned_passwords_are_masked(spark):
    texts = [
        ("set password=Summer2024! and go", "Summer2024!"), ("passwd: P@ss-w0rd#77\n", "P@ss-w0rd#77"), ('pwd = "gkwhdmrpe"', "gkwhdmrpe"),
        ("https://a.example/?password=Winter31&user=me", "Winter31"), ("password=${DB_PASSWORD}", None), ("the password: it must be long", None)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    got = [r.text for r in secrets.redact_secrets(docs).orderBy("doc_id").collect()]
    assert got == [t.replace(s, "<secret>") if s else t for t, s in texts]


def test_values_are_found_whole(spark):
    long = "&".join(f"k{n}!" for n in range(30_000))
    texts = [
        ("password=a1&b2&c3&d4&e5&f6&g7&h8&i9&j10&k11 end", "a1&b2&c3&d4&e5&f6&g7&h8&i9&j10&k11"), ("password      = hunter2Qz!\n", "hunter2Qz!"),
        ("DB_PASS=Gk4w!rtz9\n", "Gk4w!rtz9"), ("see postgres://app:Wq7rtzu2@db.example/x", "Wq7rtzu2"), (f"password={long} end", long),
        ("(password=Summer.2024!).", "Summer.2024!")]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.string) for r in secrets.find_secrets(docs).collect()}
    assert {(i, s) for i, (_, s) in enumerate(texts)} <= found
    got = [r.text for r in secrets.redact_secrets(docs.filter("doc_id != 4")).orderBy("doc_id").collect()]
    assert got == [t.replace(s, "<secret>") for i, (t, s) in enumerate(texts) if i != 4]


def test_words_with_pass_in_them_are_no_names(spark):
    docs = spark.createDataFrame([(1, "compass: north, passed: all, passenger=Ann"), (2, None), (3, "")], "doc_id long, text string")
    assert secrets.find_secrets(docs).collect() == []
