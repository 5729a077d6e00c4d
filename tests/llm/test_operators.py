"""The corpus operators on small rows: brute-force versions, round trips and held-out accuracy.

All texts, names, addresses and credentials here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidemark.llm.bpe import Vocabulary, decode_tokens, default_ranks, encode_and_decode, encode_texts
from tidemark.llm.components import components
from tidemark.llm.language import identify, learn_languages
from tidemark.llm.mixing import fair_targets, mix, mixing_plan
from tidemark.llm.near_duplicates import _full_sets, near_duplicates, rare_shingles
from tidemark.llm.quality import log_ratios, quality_scores, with_verdict
from tidemark.llm.repeated_lines import without_repeated_lines
from tidemark.llm.sharding import shard_by_metadata, with_slots
from tidemark.llm.surrogates import replace_personal_data
from tidemark.llm.top_products import top_products
from tidemark.llm.toxicity import learn_toxicity, score_toxicity

ODD = [None, "", " \n\t ", "one", "a a a a a a a a a a a a", "x" * 5000, "word " * 30_000, "é漢字 🎉 12"]
TEXT = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark, request):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), TEXT)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_match_plain_counts(spark, docs):
    texts = [r["text"] for r in docs.limit(60).collect()] + ODD + ["same line here\nsame line here\n \n \n#*"]
    rows = quality_scores(frame(spark, texts), log_ratios(frame(spark, texts).withColumn("trusted", F.col("doc_id") < 40))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        found = words(text)
        runs = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        repeated = {r for r in runs if runs.count(r) > 1} if len(runs) < 3000 else set(runs)
        covered = {i + k for i, r in enumerate(runs) if r in repeated for k in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        want = (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_quality_keeps_trusted_language_and_drops_junk(spark):
    pick = random.Random(1)
    good = [" ".join(pick.choices("the of and to in that is was for on".split(), k=80)) for _ in range(60)]
    junk = [" ".join(pick.choices("ZZ!! QQ%% @@ $$$ XX## VV&&".split(), k=80)) for _ in range(20)]
    rows = frame(spark, good + junk)
    scored = with_verdict(quality_scores(rows, log_ratios(rows.withColumn("trusted", F.col("doc_id") < 30)))).toPandas()
    assert ((scored.score > -0.12) == (scored.doc_id < 60)).all()


def test_surrogates_are_consistent_distinct_and_alike_in_form(spark):
    texts = [f"Mail ann.b{i}@mail.example.com or +1 (212) 555-{i:04d}, from 10.1.{i % 250}.7." for i in range(300)]
    texts += ["Call 212-555-0007 now. Mrs Ada Stone met Mr. Otto Stone.", "password=hunter2abc and 4111 1111 1111 1111", "nothing here", None, ""]
    got = [r["text"] for r in replace_personal_data(frame(spark, texts)).orderBy("doc_id").collect()]
    phones = [re.search(r"\+1 \((\d{3})\) (\d{3})-(\d{4})", t).groups() for t in got[:300]]
    assert len(set(phones)) == 300 and len({t.split()[1] for t in got[:300]}) == 300
    assert re.search(r"Mrs (Anna|Clara|Elena|Emma|Helen|Irene|Julia|Laura|Maria|Nora|Sara|Vera) \w+ met Mr\. \w+ \w+", got[300])
    assert "hunter2abc" not in got[301] and got[301].startswith("password=")
    digits = [int(d) for d in re.sub(r"\D", "", got[301].split(" and ")[1])]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert got[302:] == ["nothing here", None, ""]


def test_values_with_few_surrogates_are_replaced_too(spark):
    secrets = ["********", "--------", "秘密の言葉です", "!@#$%^&*"] + [f"{c}-------" for c in "abcdefghijklmnopqrstuvwxyz"]  # made up
    got = [r["text"] for r in replace_personal_data(frame(spark, [f"password: {s}" for s in secrets])).collect()]
    assert len(set(got)) == len(secrets) and not {t.removeprefix("password: ") for t in got} & set(secrets)


def test_long_secrets_are_replaced_to_their_end(spark):
    secret = "eyJhbGciOi." + "Zz9" * 300 + ".the-end"  # made up
    got = replace_personal_data(frame(spark, [f"token={secret} and more"])).first()["text"]
    assert len(got) == len(f"token={secret} and more") and got.endswith(" and more") and "Zz9Zz9" not in got and "the-end" not in got


def test_all_mentions_of_a_person_share_a_surrogate(spark):
    texts = [
        "Mr. Otto Stone called. Mr. Stone's car, Otto Stone and Stone again; Otto left. Mail Stone.x@mail.example.com",
        "Mrs Ada Stone met Herr O'Brien-Lund. Yesterday O'Brien-Lund wrote to Ada.",
        "A Stone by the river, otto and Otto: nobody has a title here.",
        "Госпожа Анна Белова и господин Белов. Белова ушла.",
        "Mr. Stone",
    ]  # made up
    got = [r["text"] for r in replace_personal_data(frame(spark, texts)).orderBy("doc_id").collect()]
    otto, stone = re.match(r"Mr\. (\w+) (\w+) called", got[0]).groups()
    assert got[0].startswith(f"Mr. {otto} {stone} called. Mr. {stone}'s car, {otto} {stone} and {stone} again; {otto} left. Mail ")
    ada, lund = re.match(rf"Mrs (\w+) {stone} met Herr (\w+)\.", got[1]).groups()
    assert got[1].endswith(f"Yesterday {lund} wrote to {ada}.") and lund != stone
    assert got[2] == texts[2] and got[4] == f"Mr. {stone}"
    anna, belova, belov = re.match(r"Госпожа (\w+) (\w+) и господин (\w+)\.", got[3]).groups()
    assert got[3].endswith(f". {belova} ушла.") and len({belova, belov, "Белова", "Белов"}) == 4
    assert not {"Otto", "Stone", "Ada"} & {otto, stone, ada}


def test_many_given_names_stay_distinct(spark):
    names = [a + b + c for a in ("Ka", "Lo", "Mi", "Ne") for b in ("ra", "te", "vi", "su", "po") for c in ("n", "l", "s")]
    got = replace_personal_data(frame(spark, [f"Mr. {n} Stone, then {n} alone" for n in names] * 2)).collect()
    pairs = {re.match(r"Mr\. (\S+) \w+, then (\S+) alone", r["text"]).groups() for r in got}
    assert len(pairs) == len(names) and all(a == b for a, b in pairs)


def test_phone_numbers_match_with_and_without_country_code(spark):
    got = replace_personal_data(frame(spark, ["+1 (212) 555-0007", "212-555-0007", "+1212 555-0007", "+44 212 555 0008"])).orderBy("doc_id").collect()
    digits = [re.sub(r"\D", "", r["text"]) for r in got]
    assert digits[0] == digits[2] == "1" + digits[1] and digits[3].startswith("44") and digits[3][2:] != digits[1]


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(2)
    plain = "river stone garden letter window market summer paper silver morning".split()
    made = [(i, " ".join(pick.choices(plain, k=60) + (["blorkscum"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    rows = spark.createDataFrame(made, TEXT + ", toxic int")
    model = learn_toxicity(rows.drop("toxic"), rows.where("doc_id < 300").select("doc_id", "toxic"))
    scored = score_toxicity(rows, model).join(rows, "doc_id").toPandas()
    assert ((scored.score >= 0.5) == (scored.toxic == 1)).all()
    odd = score_toxicity(frame(spark, ODD), model).toPandas()
    assert odd.score.between(0, 1).all() and len(odd) == len(ODD)


@pytest.mark.parametrize(("labels", "score"), [([0, 0], 0.0), ([1, 1], 1.0), ([0, 1], 0.5), ([None, None], 0.5)])
def test_toxicity_without_telling_ngrams_scores_the_toxic_share(spark, labels, score):
    rows = spark.createDataFrame([(i, "same words", x) for i, x in enumerate(labels)], TEXT + ", toxic int")
    got = score_toxicity(rows, learn_toxicity(rows.drop("toxic"), rows.drop("text"))).collect()
    assert [round(r["score"], 3) for r in got] == [score, score]


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    made = spark.range(6000).selectExpr("id doc_id", "if(id % 3 = 0, 50, 10 + id % 97) size", "if(id % 3 = 0, 7, crc32(string(id))) text_crc32", "id % 4 a", "if(id % 3 = 0, null, id % 97) b")
    got = with_slots(shard_by_metadata(made, ["a", "b"], 24)).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    assert with_slots(shard_by_metadata(made.limit(0), ["a", "b"], 24)).count() == 0


def test_later_copies_of_line_runs_are_deleted(spark):
    a, b = "a line of more than ten words that two documents share here", "a second line of more than ten words that follows the first"
    texts = [f"{a}\n{b}\nend", f"top\n{a}\n{b}\nrest", "end", None, "", f"{b}\n\n{b}"]
    rows = frame(spark, texts).withColumn("place", F.lit("kept"))
    got = without_repeated_lines(rows).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [texts[0], "top\nrest", "end", None, "", ""] and got[1]["place"] == "kept"
    assert without_repeated_lines(frame(spark, ["x", "y"])).count() == 2


def test_one_of_several_equal_rows_keeps_its_lines(spark):
    text = "a line of more than ten words that is delivered more than once\nend"
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, text)], TEXT)
    assert sorted(r["text"] for r in without_repeated_lines(rows).collect()) == ["", "", "", "", text]


def test_repeated_runs_are_as_long_as_any_earlier_text_has_them(spark):
    pick = random.Random(6)
    made = [list("PQX"), list("PQR"), list("PQR")] + [pick.choices("PQRSTUVW", k=pick.randrange(1, 14)) for _ in range(40)]
    made += [made[pick.randrange(len(made))][pick.randrange(3) :] + pick.choices("PQRS", k=3) for _ in range(20)]
    places = [(d, i) for d, lines in enumerate(made) for i in range(len(lines))]
    deleted = set()
    for n, (d, i) in enumerate(places):
        shared = lambda e, j: next((k for k, (x, y) in enumerate(zip(made[d][i:], made[e][j:])) if x != y), min(len(made[d]) - i, len(made[e]) - j))
        longest = max((shared(e, j) for e, j in places[:n]), default=0)
        deleted |= {(d, i + k) for k in range(longest) if 4 * longest >= 10}
    line = lambda name: f"{name} has four words"
    got = without_repeated_lines(frame(spark, ["\n".join(map(line, lines)) for lines in made])).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == ["\n".join(line(x) for i, x in enumerate(lines) if (d, i) not in deleted) for d, lines in enumerate(made)]


def test_top_products_match_all_products(spark):
    values = np.random.default_rng(3).integers(-50, 50, (700, 6)) * np.random.default_rng(4).integers(1, 9, (700, 1))
    values[100:300] = values[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, vector array<long>")
    got = top_products(rows, rows.where("vec_id % 20 = 0")).toPandas()
    for query, found in got.groupby("query_id"):
        scores = values @ values[query]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        assert found.sort_values("rank").vec_id.tolist() == order and found.sort_values("rank").score.tolist() == scores[order].tolist()
    assert top_products(rows.limit(0), rows).count() == 0


def test_top_products_over_many_buckets_and_query_groups(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.top_products.BUCKET_ROWS", 60)
    monkeypatch.setattr("tidemark.llm.top_products.QUERY_ROWS", 20)
    values = np.random.default_rng(5).integers(-50, 50, (900, 5)) * np.random.default_rng(6).integers(1, 60, (900, 1))
    values[:200] = values[7]  # one length fills several buckets
    values[300], values[301] = 2 * 10**7 * 256, -(2 * 10**7 * 256)  # their product leaves 64 bits
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, vector array<long>")
    got = top_products(rows, rows.where("vec_id % 9 = 0 or vec_id = 300")).toPandas()
    exact = values.astype(object) @ values.astype(object).T
    for query, found in got.groupby("query_id"):
        order = sorted((i for i in range(900) if i != query), key=lambda i: (-exact[query, i], i))[:5]
        assert found.sort_values("rank").vec_id.tolist() == order and found.sort_values("rank").score.tolist() == [exact[query, i] for i in order]
    assert got.query_id.nunique() == 101


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(5)
    texts = [" ".join(f"w{pick.randrange(3000)}" for _ in range(pick.choice([3, 12, 60, 200]))) for _ in range(60)]
    for i in range(60, 160):  # copies with a few words changed
        copy = texts[pick.randrange(60)].split()
        for _ in range(pick.randrange(4)):
            copy[pick.randrange(len(copy))] = "new"
        texts.append(" ".join(copy))
    texts += [None, "", "same", "SAME"]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if (w := words((t or "").lower())) else set() for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_duplicates(frame(spark, texts), words=4).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in got] == [(len(s), g) for s, g in zip(sets, group)]


def test_short_near_duplicates_are_all_found(spark):
    short = [" ".join(f"w{i}x{k}" for k in range(7)) for i in range(1500)]
    rows = frame(spark, [t for text in short for t in (text, text + " more")])  # 4 of 5 shingles shared
    assert near_duplicates(rows, words=4).where("component_id <> doc_id - doc_id % 2").count() == 0


def test_texts_that_share_a_phrase_are_not_compared_with_all_others(spark):
    def work(n):
        sets = _full_sets(frame(spark, [f"thank you for your w{i}" for i in range(n)]).withColumnRenamed("doc_id", "id"), 4)
        return rare_shingles(sets, 80).groupBy("rare").count().selectExpr("sum(count * count)").first()[0]

    assert work(8000) < 3 * work(4000)
    rows = frame(spark, [f"thank you for your w{i // 2}" for i in range(4000)] + [f"{'so many thanks to you and to ' * 3} w{i}" for i in range(300)])
    got = near_duplicates(rows, words=4).where("doc_id < 4000")
    assert got.where("component_id <> doc_id - doc_id % 2").count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_mix_reaches_targets(spark):
    rows = spark.range(3000).selectExpr("id doc_id", "repeat('w ', int(1 + id % 40)) text", "if(id % 3 = 0, 'big', if(id % 50 = 1, null, concat('s', id % 4))) source")
    plan = mixing_plan(rows).toPandas()
    taken = (plan["size"] * plan.copies).groupby(plan.source.fillna("~")).sum()
    targets = plan.groupby(plan.source.fillna("~")).target.first()
    assert (abs(taken - targets) <= 41).all() and plan.copies.max() <= 3
    assert mix(rows).count() == plan.copies.sum()
    assert fair_targets([10, 100], [3, 1]) == [30.0, 80.0]
    assert mix(rows.limit(0)).count() == 0


def test_languages_and_spans(spark, docs):
    model = learn_languages(docs.where("doc_id % 2 = 0"))
    got = identify(docs.where("doc_id % 2 = 1"), model).join(docs, "doc_id").toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.95
    english, german = (docs.where(f"lang = '{x}' and length(text) > 400").first()["text"][:300] for x in ("en", "de"))
    spans = identify(frame(spark, [english + " " + german]), model).first()["spans"]
    assert [s["lang"] for s in spans] == ["en", "de"] and abs(spans[1]["start"] - 301) < 25
    odd = identify(frame(spark, ODD), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in odd] == [True, True, True, False, False, False, False, False]


def test_tokens_equal_the_reference_library_and_decode(spark):
    vocabulary = Vocabulary.from_ranks(default_ranks())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(vocabulary.tokens)}, special_tokens={})
    pick = random.Random(6)
    letters = list("ab Z '\n\t\r\x1c\x85\xa0　é漢🎉٣½_-.,s") + [" "] * 6
    texts = ODD + ["".join(pick.choices(letters, k=pick.randrange(40))) for _ in range(3000)]
    rows = decode_tokens(encode_texts(frame(spark, texts), vocabulary), vocabulary).collect()
    assert sorted(encode_and_decode(frame(spark, texts), vocabulary).collect(), key=str) == sorted(rows, key=str)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["tokens"], "<u4").tolist() == plain.encode_ordinary(text) and row["decoded"] == text.encode()
