"""The text operators against plain versions of what they compute, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetline.llm import (
    line_dedup, main_text, near_dedup, neighbours, packing, passage_dedup, quality, secret_scan, sentence_pieces,
    substring_dedup,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, id string, version int, home int, kept string, label string"


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def made_up_texts():
    """Made up for the test: prose with copies, shared passages and lines, odd white space and other scripts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéöß日", k=rng.randint(1, 8))) for _ in range(300)] + ["The", "THE", "x" * 90]

    def prose(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(n))

    shared = prose(90)
    texts = [None, "", " \n\t ", "one", "a▁b \x0b c", "\n\n", "ab" * 1500, "same line again here\n" * 40]
    for i in range(60):
        text = prose(rng.randint(1, 260))
        texts.append(text + shared * (i % 5 == 0) + text[: 700 * (i % 9 == 0)])
    near = prose(200).split(" ")
    texts += [" ".join([*near[:i], "new", *near[i + 1 :]]) for i in (3, 50, 90)] + [texts[20]] * 3 + [texts[21].upper()]
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, text) for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, f"host{i % 4}" if i % 5 else None, "x", 1, 2, "y", None) for i, t in rows], SCHEMA)


def found(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_shared_lines_stay_in_the_first_document_only(docs, rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        want[i] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    assert found(line_dedup.line_dedup_digest(docs)) == want


def test_quality_counts_and_base_rules(docs, rows):
    want = {}
    for i, text in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times, covered = Counter(runs), set()
        for k, run in enumerate(runs):
            if times[run] > 1:
                covered.update(range(k, k + 8))
        want[i] = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                   len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert {k: v[:-1] for k, v in found(quality.quality_digest(docs)).items()} == want
    assert {r.doc_id for r in quality.good_documents(docs).collect()} == {i for i, v in want.items() if not v[-1]}


def test_a_bad_host_loses_all_documents_and_a_small_one_is_judged_with_the_others(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good if i % 10 == 0 else "too short", "bad") for i in range(200)]
    rows += [(1000 + i, good, f"good{i % 20}") for i in range(2000)] + [(5000, "short", "single"), (5001, good, "single")]
    kept = {r.doc_id for r in quality.quality_digest(spark.createDataFrame(rows, "doc_id long, text string, source string"))
            .where("kept").collect()}
    assert kept == {i for i, text, host in rows if text == good and host != "bad"}


def test_secrets_are_found_once_per_text_and_masked(spark):
    # Credentials made up for the test.
    key = "AKIA" + "Q7" * 8
    rows = [(1, f"é password = 'hunter22hunter' and {key}"), (2, "token: abc"), (3, None), (4, "f" * 40 + " x"),
            (5, f"é password = 'hunter22hunter' and {key}"), (6, 'secret: token = abcdefgh12')]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = found(secret_scan.secrets_digest(docs))
    assert got[1][:3] == (1, 1, 0) and got[1][4] == "assign:2:28,access:34:54" and got[5] == got[1]
    assert got[2][:3] == got[3][:3] == got[6][:3] == (0, 0, 0) and got[4][4] == "hex:0:40"
    ledger = secret_scan.scan_new(docs)
    assert ledger.count() == 5 and secret_scan.scan_new(docs, ledger).isEmpty()
    more = docs.union(spark.createDataFrame([(7, "new text")], docs.schema))
    assert secret_scan.scan_new(more, ledger).count() == 1
    newer = tuple(secret_scan.Rule(r.kind, r.pattern, r.group, r.min_chars, 2) if r.kind == "hex" else r for r in secret_scan.RULES)
    assert {tuple(r.scanned) for r in secret_scan.scan_new(docs, ledger, newer).collect()} == {("hex@2",)}
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, ledger).collect()}
    assert clean[1] == "é [secret]' and [secret]" and clean[2] == "token: abc" and clean[3] is None


def test_repeated_passages_keep_their_first_place(docs, rows):
    seen, want = set(), {}
    for i, text in sorted(rows):
        words, cut = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            run = tuple(words[k : k + 20])
            if run in seen:
                cut.update(range(k, k + 20))
            seen.add(run)
        want[i] = len(words), len(cut), sha(" ".join(w for k, w in enumerate(words) if k not in cut))
    assert found(passage_dedup.passage_digest(docs)) == want


def test_repeated_strings_go_everywhere(docs, rows):
    texts = {i: (text or "").encode() for i, text in rows}
    times = Counter(t[k : k + 400] for t in texts.values() for k in range(len(t) - 399))
    want = {}
    for i, t in texts.items():
        cut = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 399):
            if times[t[k : k + 400]] > 1:
                cut[k : k + 400] = True
        spans = int((np.diff(np.concatenate([[0], cut.astype(int)])) == 1).sum())
        want[i] = len(t), int(cut.sum()), spans, sha(bytes(b for b, c in zip(t, cut) if not c))
    assert sum(v[1] for v in want.values()) and found(substring_dedup.substring_digest(docs)) == want


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert found(near_dedup.near_digest(docs)) == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_of_a_large_group_are_found_whatever_its_ids(spark):
    # Texts made up for the test: edits that resemble their original but not each other, and a chain of edits of edits.
    rng = random.Random(8)

    def edited(words, n, name):
        out = list(words)
        for k in rng.sample(range(0, 400, 4), n):
            out[k] = f"{name}x{k}"
        return out

    original, step = [f"a{k}" for k in range(400)], [f"b{k}" for k in range(400)]
    texts = {i: original if i == 75 else edited(original, 7, i) for i in range(150)}
    for i in rng.sample(range(200, 280), 80):
        texts[i] = step = edited(step, 4, i)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    assert {i: v[1] for i, v in found(near_dedup.near_digest(docs)).items()} == {i: 0 if i < 150 else 200 for i in texts}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    assert found(near_dedup.components(links)) == {**{i: (0,) for i in range(41)}, 90: (90,), 100: (90,)}


def test_packing_keeps_every_token_and_wastes_little(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, want = Tokenizer.from_file(path), {}
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), 256):
            want[i, k // 256] = k, len(ids[k : k + 256]), zlib.crc32(ids[k : k + 256].tobytes())
    packed = packing.packed_documents(docs, path, capacity=256).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packed} == want
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.03 * sum(r.length for r in packed) / 256 + 1


@pytest.mark.parametrize("rate", [0.0, 0.3])
def test_pieces_decode_to_the_text(docs, rows, rate):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    got = found(sentence_pieces.decode_documents(sentence_pieces.encode_documents(docs, path, rate, seed=3), path))
    assert {i: text for i, (_, text) in got.items()} == {i: text or "" for i, text in rows}
    same = [list(got[i][0]) == model.encode(text or "") for i, text in rows if "▁" not in (text or "")]
    assert all(same) if rate == 0 else sum(same) < len(same) / 2
    again = found(sentence_pieces.encode_documents(docs, path, rate, seed=3))
    assert {i: v[0] for i, v in again.items()} == {i: v[0] for i, v in got.items()}


def test_every_occurrence_of_a_word_draws_its_own_cut():
    known = sentence_pieces.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    word, n = b"international", 4000
    data, starts = np.frombuffer(word * n, np.uint8), np.arange(n + 1) * len(word)
    ids = np.stack([np.arange(n)] * 3, 1)
    plain = next(sentence_pieces.encode_texts(data, starts, ids, 0.0, 1, known)).tolist()
    cuts = Counter(tuple(x.tolist()) for x in sentence_pieces.encode_texts(data, starts, ids, 0.1, 1, known))
    assert len(cuts) > 50 and 0.1 < cuts[tuple(plain)] / n < 0.9


def test_occurrences_share_the_first_look_at_their_word(monkeypatch):
    known = sentence_pieces.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    word, n, looked_up, join = b"international", 500, [], known.join
    monkeypatch.setattr(known, "join", lambda left, right: looked_up.append(len(left)) or join(left, right))
    data, starts = np.frombuffer(word * n, np.uint8), np.arange(n + 1) * len(word)
    ids = np.stack([np.arange(n)] * 3, 1)
    joins = sum(len(word) + 1 - len(x) for x in sentence_pieces.encode_texts(data, starts, ids, 0.5, 1, known))
    # A join only changes what its two neighbours can make.
    assert sum(looked_up) <= 2 * joins + 3 * len(word)


def test_nearest_neighbours_match_brute_force(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.normal(size=(700, 12)).astype(np.float32)
    vectors[600:640] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [0.0] * 12), (1000, [float("nan")] * 12), (1050, [None] * 12), (None, [1.0] * 12), (1100, [])]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"),
                                        F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits, near = 0, defaultdict(dict)
    for r in got:
        near[r.query_id][r["rank"]] = r.vec_id
        assert abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-9
    assert sorted(near) == list(range(0, 700, 50)) and near[50] == {k + 1: 600 + k for k in range(5)}
    for q in near:
        score = (unit @ unit[q]).round(12)
        score[q] = -2
        hits += len(set(near[q].values()) & set(np.lexsort((np.arange(700), -score))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(near)


def test_vectors_of_another_length_take_no_results_away(spark):
    rows = [(i, [1.0, i / 10, 0.0]) for i in range(6)] + [(50, [1.0, 2.0, 3.0, 4.0])]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                        F.col("vec_id") % 50 == 0, k=2).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == {(0, 1, 1), (0, 2, 2)}


def test_page_text_is_the_article(spark):
    # A page made up for the test.
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href=1>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><div id="main-column"><h1>Fish &amp; chips</h1>
    <p>A long  paragraph about fish,\n with <a href=2>a link</a> and more words after it.<p>A second one<br>that is long
    enough as well, with no link at all in it.</div><div class="sidebar"><ul><li><a href=3>Other</a></ul></div>
    <section id="comments"><p>A reader writes something long here that has no links in it at all.</p></section>
    <script>var a = "<p>no</p>";</script><footer>&copy; us</footer></body></html>"""
    got = found(main_text.extract_pages(spark.createDataFrame(
        [(1, "u", page, 0), (2, None, None, 0), (3, "v", "", 0)], "page_id long, url string, html string, n_chars int")))
    text = ("Fish & chips\nA long paragraph about fish, with a link and more words after it.\n"
            "A second one that is long enough as well, with no link at all in it.")
    assert got == {1: ("u", text, len(text)), 2: (None, "", 0), 3: ("v", "", 0)}


@pytest.mark.parametrize("wrapper", ["<form>{}</form>", "<div class='has-sidebar'>{}</div>", "<div id='no-sidebar'><main>{}</main></div>"])
def test_page_text_inside_a_wrapper_that_looks_like_no_article(wrapper):
    # A page made up for the test.
    story = "<div><p>A long paragraph about fish and ponds.</p><p>A second one that is long enough as well.</p></div>"
    page = wrapper.format(f"{story}<div class='sidebar'><p>Other things</p></div>")
    assert main_text.main_text(f"<html><body>{page}</body></html>") == (
        "A long paragraph about fish and ponds.\nA second one that is long enough as well.")


def test_empty_tables(spark, docs):
    none, tokens = docs.limit(0), os.environ["TOKENIZER_DIR"]
    for digest in (line_dedup.line_dedup_digest, quality.quality_digest, secret_scan.secrets_digest,
                   passage_dedup.passage_digest, substring_dedup.substring_digest, near_dedup.near_digest):
        assert digest(none).collect() == []
    assert packing.packed_documents(none, os.path.join(tokens, "word_bpe_49k.json")).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect() == []


def found_share(spark, n, links=None, **effort):
    """Share of the five nearest of every 50th of ``n`` random vectors that a search finds, and its widest beam."""
    vectors = np.random.default_rng(4).normal(size=(n, 24)).astype(np.float32)
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<float>")
    graph = neighbours.neighbour_graph(nodes) if links is None else spark.createDataFrame(links, "node long, other long")
    queries = nodes.where("node % 50 = 0").select(F.col("node").alias("query"), "node", "vector")
    found = neighbours.search(queries, nodes, graph, **effort).collect()
    held = {(row.query, row.node) for row in found}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    share = np.mean([(q, m) in held for q in range(0, n, 50) for m in np.argsort(-(unit @ unit[q]))[1:6].tolist()])
    return share, max(Counter(row.query for row in found).values())


def test_search_of_more_vectors_than_one_starting_group_holds(spark):
    assert found_share(spark, 2 * neighbours.LEAF + 500)[0] >= 0.94


def test_search_finds_the_nearest_in_every_part(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 500)
    vectors = np.random.default_rng(8).normal(size=(3000, 24)).astype(np.float32)
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<float>")
    linked = defaultdict(set)
    for node, other in neighbours.neighbour_graph(nodes).select("node", "other").collect():
        linked[node].add(other)
    ahead, reached = {0}, {0}
    while ahead:
        ahead = {other for node in ahead for other in linked[node]} - reached
        reached |= ahead
    assert len(linked) == 3000 and len(reached) < 750
    assert found_share(spark, 3000)[0] >= 0.94


def test_search_widens_until_it_finds_the_nearest(spark):
    # Links that say nothing of nearness, so a narrow beam finds little.
    random_ = random.Random(6)
    links = [(i, random_.randrange(600)) for i in range(600) for _ in range(6)]
    share, beam = found_share(spark, 600, links, beam=12, steps=2)
    assert share >= 0.94 and beam > 12


def test_masking_keeps_columns_named_like_its_own(spark):
    # The password is made up for the test.
    rows = spark.createDataFrame([("x password=abcdefgh12 y", "mine", "t"), (None, None, None)],
                                 "text string, findings string, _text string")
    masked = secret_scan.redact(rows, secret_scan.scan_new(rows))
    assert masked.columns == rows.columns
    assert set(map(tuple, masked.collect())) == {("x [secret] y", "mine", "t"), (None, None, None)}
