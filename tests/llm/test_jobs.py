"""Jobs over a landing folder against plain Python, on small made-up tables with odd rows."""

import base64
import hashlib
import random
import re

from hourvault.llm import jobs, url_rules


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_urls_get_the_longest_fitting_rule(spark):
    rng = random.Random(3)
    hosts = ["", "net", "a.net", "b.a.net", "xa.net", "org", "a.org"]
    paths = ["/", "/e", "/en", "/en/", "/en/x", "/en/xy/", "/d//e", ""]
    rules = {(h, p): url_rules.UrlRule(rng.choice(["allow", "block"]), h, p) for h in hosts[:6] for p in rng.sample(paths, 3)}
    urls = [f"{scheme}://{h.upper() if rng.random() < 0.3 else h}{p}{rest}" for scheme in ("http", "s3") for h in hosts
            for p in [*paths, "/en/xyz", "/long" * 5_000] for rest in ("", "?q=/en/", "#://a.net/en/")]
    urls += [None, "", "a.net/en/", "://", "x://a.net", "http://a.net:80/en/", "http://a.net/en/\nx", "http://ÄA.net/en/"]

    def expected(url, default):
        head, found, rest = (url or "").partition("://")
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", rest).groups() if found else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [r for r in rules.values() if (not r.host or host == r.host or host.endswith(f".{r.host}")) and path.startswith(r.path)]
        best = max(fitting, key=lambda r: (len(r.host), len(r.path)), default=None)
        return host, path, str(best) if best else None, best.verdict if best else default

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for default in ("allow", "block"):
        found = url_rules.judge_urls(pages, rules.values(), default=default).drop("url").collect()
        assert {r["page_id"]: tuple(r)[1:] for r in found} == {i: expected(u, default) for i, u in enumerate(urls)}


def test_secrets_are_counted_and_placed(spark, scratch):
    # made-up credentials, none of them real
    parts = ["password = hunter2hunter2", "api_key:'abcd'", 'TOKEN": "x/y+z=12345"', "AKIA" + "Q7" * 8, "AKIASHORT", "0af3" * 8,
             "0af3" * 7, "é😀 ", "\n", "secret", " := ", "passwd=" + "k" * 5_000, "user: bob", "https://db.example.com/x"]
    rng = random.Random(4)
    texts = [None, "", " ", *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(150)), " ".join(parts * 300)]
    kinds = [("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 8),
             ("access", "AKIA[A-Z0-9]+", 0, 0, 16), ("hex", "[0-9a-f]+", 0, 0, 32)]

    def expected(text):
        spans = [[(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "", flags)
                  if len(m[group]) >= least] for order, (kind, pattern, flags, group, least) in enumerate(kinds)]
        joined = ",".join(s[-1] for s in sorted(sum(spans, [])))
        return *map(len, spans), hashlib.sha256(joined.encode()).hexdigest()

    root = _land(spark, scratch, "documents", list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:5] for r in jobs.find_secrets(spark, root).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}


def test_archived_pages_come_back(spark, scratch):
    bodies = [None, "", "a", "é\r\n\r\nWARC/1.0\r\n", "<p>" * 400_000, "a", None, "<p>" * 400_000, "0\r\n\r\n"]
    root = _land(spark, scratch, "pages", [(i, f"http://a.net/{i}", b) for i, b in enumerate(bodies, 10)],
                 "page_id long, url string, html string")
    found = {r["page_id"]: tuple(r)[1:5] for r in jobs.archive_pages(spark, root).collect()}
    first = {}
    for page, body in enumerate(bodies, 10):
        data = (body or "").encode()
        original = first.setdefault(data, page)
        assert found.pop(page) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                                   "response" if original == page else "revisit", None if original == page else original)
    assert not found
