"""Tokens, URL rules and personal data against other implementations.

All texts, urls and personal data are made up for the tests."""

import hashlib
import random
import re

import tiktoken
from pyspark.sql import functions as F

from reshare.llm.bpe import Tokenizer, decode_texts, encode_texts, read_ranks, token_digests
from reshare.llm.pii import find_personal_data, span_list
from reshare.llm.url_rules import judge_urls

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts():
    random.seed(5)
    mixed = ["".join(chr(random.choice([random.randrange(32, 127), random.randrange(0xA0, 0x3000), 10, 32]))
                     for _ in range(150)) for _ in range(60)]
    return ["", "a", "  \n a", "the" * 3000, "é" * 300, "漢字かな" * 50, "don't I'll", "0" * 700, "ab" * 32, "ab" * 33,
            " " * 500 + "x", "<|endoftext|>", "½²³ ४५ Ⅷ", *mixed]


def test_tokens_match_reference_encoder(spark):
    ranks = read_ranks()
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=Tokenizer(ranks).ranks, special_tokens={})
    texts = [*odd_texts(), None]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, ids binary")
    decoded = {r.id: r for r in decode_texts(encode_texts(docs, ranks), ranks).collect()}
    for r in token_digests(docs, ranks).collect():
        text = texts[r.id] or ""
        want = b"".join(i.to_bytes(4, "little") for i in other.encode_ordinary(text))
        assert bytes(decoded[r.id].ids) == want and bytes(decoded[r.id].decoded) == text.encode()
        assert (r.n_tokens, r.ids_sha256) == (len(want) // 4, hashlib.sha256(want).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert encode_texts(docs.limit(0), ranks).count() == 0


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"),
         ("example.com", "/de/", "block"), ("example.com", "/de/ok", "allow"), ("org", "/fr/", "allow"),
         ("co.org", "", "block"), ("co.org", "", "allow"), ("ample.com", "/", "block")]


def judge(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [(len(h) + len(p), len(h), v, h + p) for h, p, v in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_url_rules(spark):
    random.seed(8)
    hosts = ["net", "example.net", "A.Example.NET", "b.a.example.net", "xexample.net", "example.com", "www.ample.com",
             "org", "co.org", "x.co.org", "", "É.org", "net.", "example.net:80"]
    paths = ["", "/", "/en/", "/en/x/1", "/de/ok?x=/en/", "/fr/a#b", "?q=://net/", "#/en/", "/fr\n/x"]
    urls = [None, "", "net/en/", "mailto:a@b", "x\ny://net/", *["https://" + h + p for h in hosts for p in paths]]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls[:40])],
                                  "page_id bigint, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == pages.count()
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == judge((urls + urls)[r.id]), (urls + urls)[r.id]
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


CHECKS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}
# Without this character the plain pattern only takes long to find nothing.
MUST_HOLD = {"email": "@", "ip": "."}


def test_personal_data(spark):
    random.seed(4)
    bits = ["a@b.c", "x_y@d.e", "@", ".", "mail a.b+c@ex-a.co.uk,", "1.2.3.4", "300.1.1.1", "01.002.3.255.9", "😀",
            "10.0.0.1", "000.0.00.256", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567", "+1",
            "+123 4567", " ", "\n", "é", "77", "+12 345 678 901 234 567", "4111111111111111", "-", "x"]
    texts = ["".join(random.choice(bits) + random.choice(["", " ", ", "]) for _ in range(random.randrange(12)))
             for _ in range(600)]
    texts += [None, "", "7" * 100_000, "a" * 100_000 + "@", "a.b@c.d " * 2000, "1 " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    found = find_personal_data(docs).select("id", span_list(F.filter("spans", lambda s: s["rank"] < 4)))
    for number, spans in found.collect():
        text = texts[number] or ""
        want = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
                      for rank, (kind, (pattern, valid)) in enumerate(CHECKS.items())
                      if MUST_HOLD.get(kind, "") in text
                      for m in re.finditer(pattern, text if len(text) < 50_000 or "@" not in text else "")
                      if valid(m[0]))
        assert spans == ",".join(s for _, _, s in want), text[:300]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_context_and_checksums(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "IBAN DE88 3704 0044 0532 0130 00.", "call 555-123-4567 now",
             "part 555-123-4567 now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = dict(find_personal_data(docs).select("id", span_list(F.col("spans"))).collect())
    assert "iban:5:32" in got[0] and "iban" not in got[1]
    assert got[2] == "local_phone:5:17" and got[3] == ""


def test_iban_ends_before_the_next_word(spark):
    # Published example numbers, not real accounts.
    ibans = ["AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "NO93 8601 1117 947",
             "DE89 3704 0044 0532 0130 00", "SE45 5000 0000 0583 9825 7466", "AT611904300234573201"]
    docs = spark.createDataFrame([(i, f"Pay to {iban} BIC BKAUATWW") for i, iban in enumerate(ibans)],
                                 "doc_id bigint, text string")
    got = dict(find_personal_data(docs).select(
        "id", F.filter("spans", lambda s: s["kind"] == "iban")["found"]).collect())
    assert got == {i: [iban] for i, iban in enumerate(ibans)}
