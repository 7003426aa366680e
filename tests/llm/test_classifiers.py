import random

from pyspark.sql import functions as F

from txnrisk.llm import quality_model, url_filter


def test_quality_of_held_out_texts(spark):
    """Prose and shouted junk, both made up for the test."""
    rng = random.Random(1)

    def prose():
        return " ".join(rng.choice(["the", "river", "town", "and", "old", "bridge", "of", "stone"]) + rng.choice(["", "", "s"]) for _ in range(60))

    rows = [(i, prose() if i % 3 else prose().upper().replace(" ", "!! "), "x") for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None, "x"), (None, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality_model.fitted(spark, docs, labels)
    scores = {r.doc_id: r for r in quality_model.scored(docs, model).collect()}
    assert len(scores) == 302 and all(0 <= r.score <= 1 for r in scores.values())
    assert sum(scores[i].predicted == (i % 3 > 0) for i in range(200, 300)) >= 97
    assert quality_model.fitted(spark, docs, labels.limit(0)) is None
    assert quality_model.scored(docs, None).where("score = 0.5").count() == 302
    assert quality_model.scored(docs.limit(0), model).count() == 0


def test_url_parts_and_rules(spark):
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "example.com/en/x": ("", "", None),
        "http://Example.COM": ("example.com", "", None),
        "http://example.com/": ("example.com", "/", "com/"),
        "http://a.example.com/en/1?u=http://b.net/es/": ("a.example.com", "/en/1", "example.com/en/"),
        "https://www.example.com/en/?q#x": ("www.example.com", "/en/", "www.example.com/en/"),
        "https://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/"),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "x://telecom/": ("telecom", "/", None),
        "x://Énet.NET/es/\n?": ("Énet.net", "/es/\n", "net/es/"),
        "http://a.net/es": ("a.net", "/es", None),
        "http://a.net#/es/": ("a.net", "", None),
        "http://?x": ("", "", None),
    }
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(cases)], "page_id long, url string, host int")
    model = url_filter.fitted(spark, url_filter.labelled_by_words(pages))
    rows = url_filter.verdicts(pages, model).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == list(cases.values())
    assert all(r.verdict == url_filter.RULES.get(r.rule, "allow") for r in rows)


def test_url_model_on_held_out_urls(spark):
    rng = random.Random(2)
    good, bad = [f"site{i}.example.org" for i in range(30)], [f"{w}-{i}.example.org" for w in ("casino", "spam") for i in range(4)]
    urls = [f"http://{rng.choice(good if i % 4 else bad)}/{i}?page=1" for i in range(1200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    model = url_filter.fitted(spark, url_filter.labelled_by_words(pages.where("page_id < 800")))
    judged = url_filter.verdicts(pages.where("page_id >= 800"), model)
    wrong = judged.where((F.col("verdict") == "block") != (F.col("page_id") % 4 == 0)).count()
    assert wrong <= 8
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert url_filter.verdicts(pages.limit(0), model).count() == 0


def test_suffix_statistics_count_urls_outside_the_fitted_sample(spark):
    """Hosts made up for the test; only their labels tell good from bad."""
    urls = [(f"http://h{i % 400:03}.example.org/{i // 400}", float(i % 400 % 4 == 0)) for i in range(1200)]
    labelled = spark.createDataFrame(urls, "url string, label double")
    model = url_filter.fitted(spark, labelled, fit_rows=150)
    shares = {r.suffix: r.share for r in model.suffixes.collect()}
    assert shares == {f"h{i:03}.example.org": ((i % 4 == 0) * 3 + 0.25) / 4 for i in range(400)}
    judged = url_filter.verdicts(labelled.withColumn("page_id", F.monotonically_increasing_id()), model, {})
    blocked = {r.host for r in judged.where("verdict = 'block'").select("host").distinct().collect()}
    assert blocked == {f"h{i:03}.example.org" for i in range(0, 400, 4)}
    rare = spark.createDataFrame([(u, float(i == 7)) for i, (u, _) in enumerate(urls)], "url string, label double")
    assert url_filter.verdicts(judged.selectExpr("page_id", "host as url"), url_filter.fitted(spark, rare, 20)).count() == 1200


def test_urls_of_unseen_hosts_are_judged_by_their_own_features(spark):
    """Hosts made up for the test, each seen once; many parameters tell most unwanted URLs."""
    rng = random.Random(7)

    def url(i, unwanted):
        host = rng.choice([f"city-library{i}", f"open{i}-data", f"news{i}", f"shop{i}"])
        many = unwanted if rng.random() < 0.85 else not unwanted
        return f"http://{host}.site{i}.org/a/{i}" + ("?a=1&b=2&c=3&d=4" if many else "")

    labelled = spark.createDataFrame([(url(i, i % 2 == 1), float(i % 2)) for i in range(4000)], "url string, label double")
    new = [(i, url(i, i % 2 == 1)) for i in range(10_000, 11_000)]
    found = url_filter.verdicts(spark.createDataFrame(new, "page_id long, url string"), url_filter.fitted(spark, labelled))
    right = sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in found.collect())
    assert right >= 800


def test_good_hosts_with_hyphens_are_allowed_and_known_bad_hosts_blocked(spark):
    """Like pages whose unwanted hosts all have hyphens, which says nothing about other hosts; made up for the test."""
    hosts = [f"news{i}.site.org" for i in range(40)] + ["free-bets.site.org", "cheap-pills.site.org", "spam-farm.site.org"]
    urls = [(f"http://{h}/{k % 7}/{k}",) for h in hosts for k in range(50)]
    model = url_filter.fitted(spark, url_filter.labelled_by_words(spark.createDataFrame(urls, "url string")))
    new = ["http://city-library.org/3/17", "http://open-data.gov/1/2", "http://free-bets.site.org/new/1", "http://m.spam-farm.site.org/2/9"]
    pages = spark.createDataFrame(list(enumerate(new)), "page_id long, url string")
    verdicts = [r.verdict for r in url_filter.verdicts(pages, model).orderBy("page_id").collect()]
    assert verdicts == ["allow", "allow", "block", "block"]
