"""Every operator against a plain version of itself, on small rows made up for the tests."""

import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from cashflux.llm import cap_filters, language, mixing, packing, private_data, quality, simhash, top_products, warc, wrappers

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i % 977} runs" for i in range(40_000))
#: Null, empty and very long texts, repeated rows, a null id and a null source.
ODD = [
    (1, "One two three four five six", "en", "a", 27), (1, "One two three four five six", "en", "a", 27), (2, None, None, None, None),
    (3, "", "en", "b", 0), (4, LONG, "en", "b", len(LONG)), (5, "one TWO three four five six", "en", None, 27), (None, "alone", "en", "a", 5),
    (6, " \n ", "en", "a", 3),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_meets_targets_and_limits(spark, none):
    random = np.random.default_rng(3)
    rows = [(i, f"s{int(random.zipf(1.6)) % 7}", int(random.integers(0, 900))) for i in range(1500)] + [(None, None, 4), (None, None, 4)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long"), block_words=256).toPandas()
    assert len(got) == len(rows)
    assert (got.taken <= 2 * got["size"]).all()
    per = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (abs(per.taken - per.target) <= 1).all()
    weights = dict(zip(sorted(x for x in per.index if isinstance(x, str)), [5, 2, 1] * 3, strict=False))
    free = [per.target[s] / w for s, w in weights.items() if per.target[s] < 2 * per["size"][s] - 1]
    assert max(free) - min(free) < 1e-6 * max(free)
    assert abs(per.target.sum() - 1.5 * per["size"].sum()) < 1
    assert mixing.mix(mixing.words_of(none)).count() == 0


def test_mixed_documents_come_as_often_as_the_mix_takes_them(spark, odd, none):
    random = np.random.default_rng(4)
    rows = [(i, "word " * int(random.integers(0, 90)), "en", "abcd"[int(random.zipf(1.5)) % 4], 1) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    taken = mixing.mix(mixing.words_of(docs)).where("size > 0").collect()
    want = {r.doc_id: round(r.taken / r["size"]) for r in taken if r.taken / r["size"] % 1 != 0.5}
    got = {r.doc_id: r["count"] for r in mixing.mixed_documents(docs).groupBy("doc_id").count().collect()}
    assert {i: got.get(i, 0) for i in want} == want and set(want.values()) >= {1, 2}
    assert mixing.mixed_documents(odd).where("text is null or trim(text) = ''").isEmpty()
    assert mixing.mixed_documents(none).count() == 0


def plain_fingerprint(text):
    words = [w.lower() for w in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), seed=42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_reach_over_near_fingerprints(spark, odd, none):
    got = simhash.near_duplicates(odd).collect()
    assert {r.fp & (2**64 - 1) for r in got} == {plain_fingerprint(r[1]) for r in ODD}
    groups = {r.doc_id: r.component_id for r in got if r.doc_id}
    assert groups == {1: 1, 2: 2, 3: 2, 4: 4, 5: 1, 6: 2}
    kept = simhash.drop_near_duplicates(odd).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 1, 2, 4]
    assert simhash.near_duplicates(none).count() == 0


def test_near_links_find_every_pair(spark):
    random = np.random.default_rng(1)
    base = random.integers(-(2**63), 2**63, 60)
    prints = sorted({int(b) ^ -(-(1 << int(i)) if i == 63 else 1 << int(i)) if j else int(b) for b in base for j, i in enumerate(random.integers(0, 62, 3))})
    prints += [p ^ 5 for p in prints[:40] if p ^ 5 not in prints]
    rows = [(i, p) for i, p in enumerate(prints)]
    got = {tuple(sorted(r)) for r in simhash.near_links(spark.createDataFrame(rows, "node long, fp long")).collect()}
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2
    assert got == {(i, j) for i, a in rows for j, b in rows if i < j and near(a, b)}


def test_packing_keeps_every_token(odd, none):
    file = packing.default_tokenizer()
    rows = packing.pack(packing.token_pieces(odd, file, 64, with_ids=True), 64).toPandas()
    tokenizer = Tokenizer.from_file(file)
    want = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0], dtype="<u4").tobytes() for r in ODD if r[0]}
    for r in rows[rows.doc_id.notna()].itertuples():
        part = want[r.doc_id][4 * r.start : 4 * (r.start + r.length)]
        assert (part, zlib.crc32(part)) == (bytes(r.ids), r.ids_crc32)
    for _, members in rows.sort_values("offset").groupby("sequence_id"):
        assert members.offset.tolist() == [0, *members.length.cumsum().tolist()[:-1]]
        assert members.length.sum() <= 64
    assert packing.packed(none, file).count() == 0


def test_private_data_has_known_formats_and_what_patterns_introduce(spark, odd, none):
    # Made-up people and numbers.
    rows = [(100 + i, f"é please call me: +1 (202) 555-01{i:02d} or a@b.example.org_x@d.io now", "en", "a", 1) for i in range(10)]
    rows += [(50, "please call me: 555-0123-99", "en", "a", 1), (51, "card 4111 1111 1111 1111, host 10.0.0.256 or 10.0.0.25", "en", "a", 1), (52, "1" * 50_000, "en", "a", 1)]
    docs = spark.createDataFrame(rows, DOCS).unionByName(odd)
    got = {r.doc_id: r for r in private_data.private_spans(docs).collect()}
    spans = lambda i: [(s.kind, got[i].text[s.start : s.end]) for s in got[i]._spans]
    assert spans(103) == [("phone", "+1 (202) 555-0103"), ("email", "a@b.example.org"), ("email", "_x@d.io")]
    assert spans(50) == [("phone", "555-0123-99")] and not got[50]._base
    assert spans(51) == [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25")]
    assert spans(52) == spans(2) == []
    clean = {r.doc_id: r for r in private_data.redacted(docs).collect()}
    assert clean[51].text == "card [card], host 10.0.0.256 or [ip]" and clean[51].n_chars == len(clean[51].text)
    assert private_data.redacted(none).count() == 0


def test_unknown_identifiers_do_not_count_against_a_pattern(spark):
    # Made-up people and numbers.
    rows = [(i, f"hello, my number is +1 (202) 555-01{i:02d}", "en", "a", 1) for i in range(6)]
    rows += [(10 + i, f"hello, my number is 202 555-01{i:02d}", "en", "a", 1) for i in range(6)]
    rows += [(20 + i, f"noted as of +1 (202) 555-02{i:02d}", "en", "a", 1) for i in range(4)]
    rows += [(30 + i, f"noted as of 2024-05-1{i}", "en", "a", 1) for i in range(4)] + [(40, "noted as of 202 555-0300", "en", "a", 1)]
    found = {r.doc_id: [s.value for s in r._spans] for r in private_data.private_spans(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[10 + i] for i in range(6)] == [[f"202 555-01{i:02d}"] for i in range(6)]
    assert found[30] == found[40] == []


def test_email_patterns_find_addresses_without_a_known_format(spark):
    # Made-up people and addresses.
    rows = [(i, f"so write me at: ana{i}@example.org now", "en", "a", 1) for i in range(4)]
    odd_ones = ["ana@localhost", "ana at example dot org", "ana.lee [at] example [dot] co.uk", "ana42", "7xana-1"]
    rows += [(10 + i, f"so write me at: {x}, thanks", "en", "a", 1) for i, x in enumerate(odd_ones)] + [(20, "we met ana42 at home", "en", "a", 1)]
    found = {r.doc_id: [(s.kind, s.value) for s in r._spans] for r in private_data.private_spans(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[10 + i] for i in range(5)] == [[("email", x)] for x in odd_ones]
    assert found[20] == []


def test_classifiers_predict_documents_they_never_saw(spark, data_root, odd, none):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    model = quality.learn(docs, labels)
    scored = quality.with_score(docs.where(quality.is_held_out()), model).join(labels, "doc_id").toPandas()
    assert ((scored.score >= quality.THRESHOLD) == (scored.quality == 1)).mean() > 0.95
    assert all(0 <= r.score <= 1 for r in quality.with_score(odd, model).collect())
    assert quality.with_score(odd, quality.learn(none, labels)).count() == len(ODD)
    trees = language.learn(docs)
    named = language.with_language(docs.where(language.is_held_out()), trees).toPandas().dropna(subset=["lang"])
    assert (named.lang == named.lang_pred).mean() > 0.97
    found = {r.doc_id: r.lang_pred for r in language.with_language(odd, trees).collect()}
    assert found[2] == found[3] == found[6] == "und" and found[4] in trees.languages
    assert language.with_language(odd, language.learn(none)).where("lang_pred = 'und'").count() == len(ODD)


def vectors(spark):
    random = np.random.default_rng(5)
    x = random.normal(size=(300, 16)).astype("f4")
    x[100:160] = x[0] + 0.1 * random.normal(size=(60, 16))
    x[200:220] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None])]
    return x.astype("f8"), spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_near_vectors_match_all_pairs(spark):
    x, table = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in cap_filters.near_vectors(table).collect()}
    assert [got[i].n_links for i in range(300)] == near.sum(axis=1).tolist()
    component = np.arange(300)
    for _ in range(300):
        component = np.minimum(component, np.where(near, component, 300).min(axis=1))
    assert [got[i].component_id for i in range(300)] == component.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 904))
    assert cap_filters.near_vectors(table.limit(0)).count() == 0


def test_top_products_match_all_products(spark):
    x, table = vectors(spark)
    whole = np.floor(256 * x)
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(tuple(r) for r in top_products.top_products(table).collect()) == want
    assert top_products.top_products(table.limit(0)).count() == 0


def test_top_products_find_copies_that_are_the_longest_vectors(spark):
    # the squared length is 3, whose root times itself rounds to less than 3
    rows = [(i, [1 / 256] * 3) for i in range(6)] + [(i, [1 / 256, 0.0, 0.0]) for i in range(6, 12)]
    got = top_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(tuple(r) for r in got) == [(0, i, i, 3) for i in range(1, 6)]


def test_archive_round_trip(spark, tmp_path):
    big, small = "<p>é</p>" * 300, "<p>x</p>"
    rows = [(1, "http://a/1", big), (2, None, big), (3, "http://a/3", small), (4, "http://a/4", small), (5, "u", None), (7, "u", big + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"{tmp_path}/archive"
    manifest = warc.write_archive(pages, folder, file_bytes=200, shard_bytes=2000)
    got = {r.page_id: r for r in warc.read_archive(manifest, folder).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in got.items()} == {
        i: ("revisit" if i == 1 else "response", 2 if i == 1 else None, len((html or "").encode())) for i, _, html in rows
    }
    empty = warc.write_archive(pages.limit(0), f"{tmp_path}/empty")
    assert warc.read_archive(empty, f"{tmp_path}/empty").count() == 0


def test_wrappers_keep_the_article_alone(spark):
    page = lambda i: (
        f"<html><head><title>t</title></head><body class=home><nav><a href=/>Home</a></nav><div id='cookie-notice'>We use cookies</div>"
        f"<main><h1>Title {i} &amp; more</h1><p>First <b>line</b> {i}<br>goes on<p>Second</p><div class='comments'><p>Nice {i}</p></div></main>"
        f"<script>var t = '</p>';</script><form><p>Your mail</p></form><footer>&copy; us</footer></body></html>"
    )
    rows = [(i, f"https://Site.example/{i}", page(i)) for i in range(5)] + [(8, None, None), (9, "https://other.example", "<p>Only <i>text")]
    got = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3 & more\nFirst line 3 goes on\nSecond"
    assert got[8] == "" and got[9] == "Only text"


def article_of(*pages):
    """Text of the last of a host's pages."""
    whole = wrappers.Wrapper()
    for page in pages:
        whole = whole.align(wrappers.wrapper_of(wrappers.blocks_of(page)))
    paths, template = whole.article()
    return [b.text for b in wrappers.blocks_of(pages[-1]) if b.path in paths and b.text not in template]


@pytest.mark.parametrize("opening", ["div class='content has-sidebar'", "div id=page class=no-sidebar", "div class='header-fixed share'", "form id=menu"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_layout_elements_put_no_article_aside(opening, inner):
    pages = [
        f"<body><nav><p>Start here</nav><{opening}><{inner}><h1>Title {i}</h1><p>{'Some words ' * 20}{i}</{inner}>"
        f"<div class=sidebar><p>Other news {i}</div></{opening.split()[0]}><footer>About us</footer></body>"
        for i in range(2)
    ]
    assert article_of(*pages) == ["Title 1", "Some words " * 20 + "1"]


def test_long_comments_stay_aside():
    comments = "<article class=comment-body><p>I think so too</article>" * 90
    assert article_of(f"<div class=text><p>A short note</div><div class=comments>{comments}</div>") == ["A short note"]


@pytest.mark.parametrize("n", [2, 3, 5])
def test_texts_that_articles_share_stay(n):
    shared = "<h1>Terms of use</h1><p>The same long text in every version of it</p><h2>Summary</h2>"
    want = ["Terms of use", "The same long text in every version of it", "Summary"]
    for part in ("article", "div"):
        pages = [f"<body><nav>Home</nav><{part}>{shared}<div>Version {i}</div></{part}></body>" for i in range(n)]
        assert article_of(*pages) == [*want, f"Version {n - 1}"]


def test_texts_around_unmarked_articles_go():
    pages = [f"<body><div><h4>Our site</h4><p>{'Many words ' * 9}{i}</p></div></body>" for i in range(3)]
    assert article_of(*pages) == ["Many words " * 9 + "2"]


def test_pipeline_stages_keep_the_columns(spark, data_root, odd, none):
    folder = os.path.join(data_root, "sf0.001")
    for name, stage in corpus_pipeline.STAGES:
        for docs in (odd, none):
            out = stage(spark, docs, folder)
            assert name == "pack" or out.columns == docs.columns
            out.count()
