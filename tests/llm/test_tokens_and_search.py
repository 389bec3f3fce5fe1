"""Token files, packing, search, personal data, models and the address filter on small made-up rows."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from linkpulse.llm import language, toxicity, url_filter
from linkpulse.llm.inner_products import top_inner_products
from linkpulse.llm.packing import pack, sequences
from linkpulse.llm.personal_data import KINDS, _hinted_words, find_personal_data, fixed_forms, luhn, redact
from linkpulse.llm.staging import sampled_texts
from linkpulse.llm.token_store import read_token_store, write_token_store
from linkpulse.llm.tokens import encoder
from linkpulse.llm.words import text_slices

TEXTS = [None, "", "  a  b \n\n c ", "it's <|endoftext|> é 123!!! ", "tail\u3000 x\r\n", "word " * 3000, "ñandú É à la"]


def whole(tokenizer, text):
    return [*encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_cut_texts_encode_like_whole_ones(tokenizer):
    ids, starts = encoder(tokenizer).encode(pa.array(TEXTS), 0)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [whole(tokenizer, t) for t in TEXTS]


def test_token_store_round_trip(spark, documents, tokenizer, tmp_path):
    write_token_store(documents(TEXTS), str(tmp_path / "s"), tokenizer)
    rows = read_token_store(spark, str(tmp_path / "s")).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [whole(tokenizer, t) for t in TEXTS]
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert [r.asDict() for r in read_token_store(spark, str(tmp_path / "s"), [3]).collect()] == [rows[3].asDict()]


def test_stored_documents_without_an_id(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (3, "c"), (3, "d"), (5, "e")], "doc_id long, text string").coalesce(1)
    write_token_store(docs, str(tmp_path / "s"), tokenizer)
    rows = read_token_store(spark, str(tmp_path / "s"))
    assert sorted(str(r.doc_id) for r in rows.collect()) == ["3", "3", "5", "None", "None"]
    assert [r.doc_id for r in read_token_store(spark, str(tmp_path / "s"), [3]).collect()] == [3, 3]


def test_samples_are_bounded_whatever_the_rows(spark):
    # 3,000 copies of one text, 2,000 texts of their own, one very long text and rows without text.
    texts = ["copy"] * 3000 + [f"text {i}" for i in range(2000)] + ["x" * 100_000] + [None] * 3000
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    found = [r.text for r in sampled_texts(docs, 200, 50_000).collect()]
    assert 120 < len(found) < 280 and len(set(found)) == len(found) and max(map(len, found)) < 20
    assert sum(len(r.text) for r in sampled_texts(docs, 10_000, 2000).collect()) < 4000
    assert sampled_texts(docs, 10_000, 1 << 20).count() == 2002
    assert not sampled_texts(docs.where("text is null"), 10, 10).count()


def test_slices_are_bounded_by_rows():
    batch = pa.record_batch({"text": pa.array(["a", None, "b" * 50] * 7)})
    parts = list(text_slices(iter([batch]), size=100, most=4))
    assert max(p.num_rows for p in parts) == 4
    assert pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()


def test_packing_round_trip(documents, tokenizer):
    pieces = pack(documents(TEXTS), tokenizer, length=64)
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start))
    for i, text in enumerate(TEXTS):
        assert [x for r in rows if r.doc_id == i for x in np.frombuffer(r.ids, "<u4").tolist()] == whole(tokenizer, text)
    out = sequences(pieces, 64).orderBy("sequence_id").collect()
    assert {len(r.ids) for r in out[:-1]} == {256}
    assert sum(r.length for r in rows) > 64 * (len(out) - 1)
    assert not pack(documents(["x"]).where("doc_id < 0"), tokenizer).count()


def test_exact_search(spark):
    rnd = np.random.default_rng(2)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(rnd.normal(size=(120, 6)).round(1))]
    rows += [(200, None, 0), (201, [float("nan")] * 6, 0), (202, [None] * 6, 0), (203, [1.0], 0), (204, [], 0), (None, [9.0] * 6, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int").repartition(4)
    got = sorted(tuple(r) for r in top_inner_products(table, table.where("vec_id % 10 = 0"), k=4).collect())
    values = np.floor(256 * np.array([r[1] for r in rows[:120]])).astype(int)
    want = []
    for q in range(0, 120, 10):
        best = sorted((-int(values[q] @ v), i) for i, v in enumerate(values) if i != q)[:4]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == want


def test_fixed_forms_of_personal_data():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    card = re.compile(r"[0-9]([\x20-]?[0-9])+")
    rnd = random.Random(4)
    for _ in range(3000):
        text = "".join(rnd.choice("a1b.@-+ 9(2") for _ in range(40))
        want = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        for m in card.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                want.append((m.start(), 2, m.end()))
        assert [s for s in fixed_forms(text) if s[1] in (0, 2)] == sorted(want)


def test_contexts_reveal_identifiers(documents):
    # Made-up numbers: the last one lacks a digit, so only its context tells what it is.
    texts = [f"please call me on +1 202 555 01{i:02d} today" for i in range(20)] + ["please call me on 555019999 today", None, "no data"]
    known = [f"x on +12025550{i:03d} y" for i in range(9)] + ["x on 12025550999 y"]
    found = find_personal_data(documents(texts + known))
    masked = redact(found).select("row.doc_id", F.col("masked").alias("text"))
    rows = found.select("doc_id", "spans").join(masked, "doc_id")
    got = {r.doc_id: r for r in rows.collect()}
    assert got[0].text == "please call me on [phone] today" and KINDS[got[0].spans[0]["kind"]] == "phone"
    assert got[21].text is None and got[22].text == "no data"
    assert got[20].text == "please call me on [phone] today" and got[32].text == "x on [phone] y"


def test_contexts_reveal_other_forms(documents):
    # Made-up contact data: the last text of each kind is written in a way that only its context explains.
    texts = [f"please call me on +44 20 7946 09{i:02d} today" for i in range(20)] + ["please call me on (020) 7946 0958 today"]
    texts += [f"mail to user{i}@example.com now" for i in range(20)] + ["mail to <root@localhost> now"]
    texts += [f"server at 192.0.2.{i} is up" for i in range(20)] + ["server at 2001:db8::17 is up"]
    texts += ["ordered 020 7946 0958 pieces", "see note@home or 12:30:45"]
    masked = redact(find_personal_data(documents(texts))).select("row.doc_id", "masked")
    got = dict(map(tuple, masked.collect()))
    assert [got[i] for i in (20, 41, 62)] == [
        "please call me on [phone] today", "mail to <[email]> now", "server at [ip] is up"]
    assert [got[i] for i in (63, 64)] == texts[63:]


def test_toxic_words_are_learned(spark, documents):
    # Made-up insults in made-up prose.
    rnd = random.Random(6)
    plain = [f"w{i}" for i in range(60)]
    texts, toxic = [], []
    for i in range(200):
        words = rnd.choices(plain, k=40)
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            words[rnd.randrange(40)] = rnd.choice(["grunk", "blarg"])
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 5], "doc_id long, toxic int")
    docs = documents([*texts, None, "", "é GRUNK!"])
    got = {r.doc_id: r for r in toxicity.tag(docs, toxicity.train(docs, labels)).collect()}
    assert [int(got[i].score >= 0.5) for i in range(200)] == toxic
    assert got[200].score == got[201].score == 0
    assert [(s.start, s.end) for s in got[202].spans] == [(2, 7)]
    assert got[0].row.score == 1.5
    none = toxicity.train(docs, labels.where("toxic = 0"))
    assert toxicity.tag(docs, none).where("score >= 0.5").count() == 0


def test_rare_toxic_words_are_learned(spark, documents):
    # Made-up insults in made-up prose: one of them is rare and always follows the same word.
    rnd = random.Random(7)
    texts = []
    for i in range(1800):
        words = rnd.choices(["you", *(f"w{j}" for j in range(60))], k=20)
        if i < 600:
            words[rnd.randrange(20)] = "you blarg" if i % 30 == 0 else "grunk"
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(1800)], "doc_id long, toxic int")
    field = toxicity.train(documents(texts), labels)
    new = documents(["w1 w2 you blarg w3", "w1 w2 grunk", "w4 you w5"])
    assert [r.score >= 0.5 for r in toxicity.tag(new, field).orderBy("doc_id").collect()] == [True, True, False]


def test_languages(spark):
    rnd = random.Random(8)
    words = {"aa": ["the", "with", "thing"], "bb": ["und", "sicher", "zwar"]}
    rows = [(i, " ".join(rnd.choices(words[k], k=12)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "123 !", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(docs, language.train(docs.where("doc_id > 9"))).collect()}
    assert [got[i].nearest for i in range(80)] == [k for _, _, k in rows]
    assert (got[90].lang, got[90].score, got[91].nearest) == ("und", 0, "und")


def test_copies_leave_a_language_its_texts(spark):
    rnd = random.Random(8)
    words = {"aa": ["the", "with", "thing"], "bb": ["und", "sicher", "zwar"]}
    rows = [(i, " ".join(rnd.choices(words[k], k=12)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame(rows + [(i, "with the thing", "aa") for i in range(40, 8000)], "doc_id long, text string, lang string")
    centres = language.train(docs, sample=20)
    assert set(centres.langs) == {"aa", "bb"}
    assert centres.langs.count("aa") == language.CLUSTERS


def test_addresses(spark):
    assert url_filter.likeliest_split("freebets", {"free": 9, "bets": 5, "freeb": 1}, 100) == ["free", "bets"]
    urls = ["http://A.example.com/en/x?q", "https://www.example.com/en/", "ftp://b.net/fr/1", "nothing", None, "http://com", "x://com/", "http://b.org/fr/1"]
    pages = spark.createDataFrame([(i, u, "<p>free bets</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/fr/": "block"}
    got = {r.page_id: r for r in url_filter.judge(pages, rules).collect()}
    assert [got[i].rule for i in range(8)] == ["example.com/en/", "www.example.com/en/", "net/fr/", None, None, None, "com/", None]
    assert (got[0].host, got[0].path, got[3].host, got[5].path) == ("a.example.com", "/en/x", "", "")
    assert got[7].verdict == "block"


def test_words_that_could_be_identifiers_are_read_once():
    # made-up text; a word of two million letters must not take quadratic time
    text = "x" * 2_000_000 + " call a@b.c, (12-34-56) or 12345 @user 1@"
    assert [text[a:b] for a, b in _hinted_words(text)] == ["a@b.c", "(12-34-56"]
