"""Personal data and secrets in short texts.  All people, numbers and credentials here are made up for the tests."""

from geoslice.llm.guess_cost import guess_cost
from geoslice.llm.personal_data import find_personal_data
from geoslice.llm.secrets import find_secrets, secret_spans, without_secrets


def _found(spark, *texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = find_personal_data(docs, ["doc_id"]).orderBy("doc_id").collect()
    return [[(s.kind, t[s.start:s.stop]) for s in r.spans] for r, t in zip(rows, [t or "" for t in texts])]


def test_valid_spans_only(spark):
    text = "é😀 a@b.example 1.2.3.4.5.6.7.8 300.1.1.1 x 4111-1111 1111 1111 x 4111 1111 1111 1112 x +1 (972) 555-6416 +12 34"
    assert _found(spark, text, None, "") == [
        [("email", "a@b.example"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111-1111 1111 1111"), ("phone", "+1 (972) 555-6416")], [], []]


def test_addresses_with_zeros(spark):
    found = _found(spark, "0.0.0.0 10.0.0.1 010.000.1.1 192.168.0.7", "10.0.0.256 10.00300.0.1 0.0.0", "0" * 100_000 + ".0.0.0")
    assert [[text for _, text in spans] for spans in found[:2]] == [["0.0.0.0", "10.0.0.1", "010.000.1.1", "192.168.0.7"], []]
    assert len(found[2]) == 1


def test_context_and_checksums_decide_on_further_kinds(spark):
    found = _found(spark, "IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB83 WEST 1234 5698 7654 32.", "call 415-555-2671", "row 415-555-2671",
                   "SSN: 123-45-6789", "part 123-45-6789")
    assert found == [[("iban", "GB82 WEST 1234 5698 7654 32")], [], [("local", "415-555-2671")], [], [("national", "123-45-6789")], []]


def test_long_runs_take_linear_time(spark):
    assert _found(spark, "1" * 300_000, "a" * 300_000 + "@", "+" + "1 " * 100_000, "1." * 100_000)[:3] == [[], [], []]


def test_guess_cost_tells_placeholders_from_secrets():
    cheap = ["", "password", "changeme", "qwertyuiop", "aaaaaaaaaaaaaaaa", "abcabcabcabc", "2024-05-17", "P@ssw0rd", "password2024"]
    dear = ["x9K!vTq27LmZ", "hG7-pWz2rQ8b", "Tr0ub4dor&3xyz!Q"]
    assert max(map(guess_cost, cheap)) < 7 < 9 < min(map(guess_cost, dear))
    assert guess_cost("qwerty" + "x9K!vT") <= guess_cost("qwerty") + guess_cost("x9K!vT") + 1e-9
    assert guess_cost("ab" * 50_000) < 9


def test_secret_spans():
    text = "PassWord = 'abc123' token: x1 AKIA" + "Z" * 16 + " " + "0a" * 12 + " " + "0a" * 11 + " the pwd is x9K!vTq27LmZ and pwd: changeme"
    assert [(k, text[a:b]) for k, a, b in secret_spans(text)] == [
        ("assign", "PassWord = 'abc123"), ("access", "AKIA" + "Z" * 16), ("hex", "0a" * 12), ("guess", "x9K!vTq27LmZ")]
    assert secret_spans(None) == secret_spans("") == secret_spans("the secret of tokenization is simple") == []


def test_secrets_after_several_credential_words():
    values = lambda text: [text[a:b] for k, a, b in secret_spans(text) if k == "guess"]
    assert values("the bearer token is x9K!vTq27LmZ") == values("secret token: x9K!vTq27LmZ") == ["x9K!vTq27LmZ"]
    assert values("bearer:token=!x9K!vTq27LmZ") == ["token=!x9K!vTq27LmZ"]
    assert len(values("token=!" * 50_000)) == 1


def test_secrets_of_letters_only():
    values = lambda text: [text[a:b] for k, a, b in secret_spans(text) if k == "guess"]
    assert values("my token is qZkWmXvRtYpLsDfG.") == ["qZkWmXvRtYpLsDfG."]
    assert values("a token is information, a secret JavaScript API Documentation, bearer TOKENIZATION") == []


def test_joined_words_are_no_secret_but_passphrases_are():
    values = lambda text: [text[a:b] for k, a, b in secret_spans(text) if k == "guess"]
    assert values("Password reset-instructions. A secret well-known to the Secret Service/Treasury, token API-KEY") == []
    assert values("passphrase correct-horse-battery-staple, token is qZkWmXvR-tYpLsDfG") == ["correct-horse-battery-staple", "qZkWmXvR-tYpLsDfG"]


def test_secrets_of_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (3, "key AKIA" + "Z" * 16 + " end", 7)], "doc_id long, text string, spans int")
    assert [len(r.spans) for r in find_secrets(docs, ["doc_id"]).orderBy("doc_id").collect()] == [0, 0, 1]
    assert without_secrets(docs).orderBy("doc_id").collect() == [(1, None, 5), (2, "", 6), (3, "key [secret] end", 7)]
    assert find_secrets(docs.limit(0), ["doc_id"]).count() == 0
