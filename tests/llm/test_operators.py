"""Corpus operators on small rows, against plain versions of what they compute."""

import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from wattline.llm import bpe, exact_dedup, fingerprints, html_text, langid, mixing, near_dedup, passages, token_files, warc
from wattline.llm.shared import WORD, shared_path

WORDS = ["".join(random.Random(i).choices("abcdefgh", k=2 + i % 6)) for i in range(500)]  # made up
SCHEMA = "doc_id long, text string, lang string, source string, row int, n int, own string"


def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sentence(rng, words, size=40):
    return " ".join(rng.choice(words) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies, a shared passage, nulls and repeated ids."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    base = [sentence(rng, words, 80) for _ in range(12)]
    near = [text.rsplit(" ", 1)[0] + " changed" for text in base[:4]]
    passage = sentence(rng, words, 30)
    shared = [f"{sentence(rng, words)} {passage} {sentence(rng, words)}" for _ in range(4)]
    texts = [*base, *near, *shared, base[0].upper(), base[1], None, None, "", " \n ", "one", "ONE", "ü" * 300, "ab " * 900]
    made = [(i, t, "en", ["a", "b", None][i % 3], 1, 2, "x") for i, t in enumerate(texts)]
    return [*made, made[3], (None, "no id", None, None, None, None, None), (None, base[2], "en", "a", 0, 0, "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    path = shared_path(spark, "docs")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_the_largest_id(docs, rows, empty):
    found = exact_dedup.exact_duplicates(docs).collect()
    lower = {}
    for row in rows:
        lower.setdefault((row[1] or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")), []).append(row[0])
    digests = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in lower.items()}
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(digests)
    for r in found:
        ids = digests[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_cuckoo_index_grows_and_deletes():
    index = exact_dedup.CuckooIndex(buckets=2)
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, key in enumerate(keys):
        index.put(key, i)
    assert all(index.get(key) == i for i, key in enumerate(keys))
    assert all(index.delete(key) for key in keys[::2]) and not index.delete(keys[0])
    assert len(index) == 1500 and index.get(keys[0]) is None and index.get(keys[1]) == 1


def shingles(text, size):
    import re

    words = re.findall(WORD, (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    found = near_dedup.near_duplicates(docs, words=4).collect()
    sets = [shingles(row[1], 4) for row in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted((str(r[0]), len(s), str(ids[g])) for r, s, g in zip(rows, sets, group))
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == want
    assert sum(r.kept for r in found) == len(ids)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_an_added_passage_does_not_keep_a_text_from_its_copies(spark):
    # Made-up sketches: three copies, one with an added passage that a fourth text has, too.
    text, passage = list(range(100, 152)), list(range(12))
    sketches = [(0, text), (1, text), (2, passage + text), (3, passage + list(range(200, 240)))]
    classes = spark.createDataFrame([(row, len(s), s) for row, s in sketches], "row long, n long, sketch array<long>")
    lists = {}
    for r in near_dedup._lists(classes).collect():
        lists.setdefault(r.row, set()).add(r.value)
    assert lists[2] & lists[0] and lists[2] & lists[1]


def test_a_large_group_of_near_copies_is_one_component(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    copies = []
    for i in range(400):  # made up for the test: each copy has other words in three places
        words = list(base)
        for _ in range(3):
            words[rng.randrange(200)] = f"x{rng.random()}"
        copies.append((i, " ".join(words)))
    found = near_dedup.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_repeated_passages_equal_a_scan_in_order(docs, rows, empty):
    found = sorted((str(r.doc_id), bytes(r.kept), r.n_spans) for r in passages.remove_repeats(docs).collect())
    seen, want = set(), []
    numbered = {(r.doc_id, r.text): [] for r in docs.collect()}
    for text_id, text in sorted(numbered, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        for _ in range(sum((r[0], r[1]) == (text_id, text) for r in rows)):
            data, end, kept, runs = (text or "").encode(), 0, bytearray(), 0
            for at in range(len(data)):
                part = data[at : at + 100]
                if len(part) == 100 and part in seen:
                    runs += at >= end if at else 1
                    end = at + 100
                seen.add(part)
                if at >= end:
                    kept.append(data[at])
            want.append((str(text_id), bytes(kept), runs))
    assert [w[:2] for w in sorted(want)] == [f[:2] for f in found]
    assert passages.remove_repeats(empty).count() == 0


def without_repeats(texts):
    """What is left of each text, by looking up every string of 100 bytes."""
    seen, out = set(), []
    for data in texts:
        end, kept = 0, bytearray()
        for at in range(len(data)):
            part = data[at : at + 100]
            if len(part) == 100 and part in seen:
                end = at + 100
            seen.add(part)
            if at >= end:
                kept.append(data[at])
        out.append(bytes(kept))
    return out


def test_a_line_in_very_many_texts_is_compared_string_by_string(spark):
    rng = random.Random(9)
    # Made-up texts around one line; every tenth one repeats more than the line.
    line, more = ("".join(rng.choices("abcdefgh ", k=size)) for size in (90, 30))
    around = lambda: "".join(rng.choices("ijklmnop ", k=90))
    texts = [around() + line + (more if i % 10 == 0 else "") + around() for i in range(2 * passages.CROWD)]
    path = shared_path(spark, "lines")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(path)
    found = {r.doc_id: bytes(r.kept) for r in passages.remove_repeats(spark.read.parquet(path)).collect()}
    assert [found[i] for i in range(len(texts))] == without_repeats([text.encode() for text in texts])
    segments = passages._find_segments([passages.pa.RecordBatch.from_pydict({"text": texts, "doc": range(len(texts)), "row": range(len(texts))})])
    assert passages.CROWDED in {anchor for batch in passages._settle(segments) for anchor in batch.column("anchor").to_pylist()}


def test_anchors_are_compared_without_holding_all_of_them():
    rng, read = random.Random(10), []

    def batches():
        for anchor in range(1, 41, 2):
            read.append(anchor)
            segments = [rng.randbytes(180) for _ in range(500)]
            columns = {"anchor": [anchor] * 500, "doc": range(500), "row": range(500), "start": [0] * 500, "segment": segments}
            yield passages.pa.RecordBatch.from_pydict(columns)

    next(passages._compare(batches()))
    assert len(read) < 10


def test_suffixes_are_sorted_by_depth():
    data = np.frombuffer(b"abracadabra" * 30 + b"banana" * 20, dtype=np.uint8)
    order = passages.suffix_order(data, 100)
    suffixes = [data[i : i + 100].tobytes() for i in order]
    assert suffixes == sorted(suffixes)


def test_encoding_equals_the_tokenizers_library(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary_path())
    found = bpe.decode(bpe.encode(docs, vocabulary_path(), keep=("doc_id", "text")).withColumnRenamed("text", "whole"), vocabulary_path())
    for r in found.collect():
        assert r.ids == library.encode(r.whole or "", add_special_tokens=False).ids and r.text == (r.whole or "")
    assert bpe.encode(empty, vocabulary_path()).count() == 0
    rng = random.Random(2)
    odd = ["".join(rng.choice("aab  \n\t'st12é<|endoftext|>\xa0漢") for _ in range(60)) for _ in range(500)] + ["<|endoftext|> a<|endoftext|>", "z" * 5000]
    ids, starts = bpe.vocabulary(vocabulary_path()).encode(odd)
    for text, a, b in zip(odd, starts[:-1], starts[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip_and_checksums(spark, docs, rows):
    path = shared_path(spark, "tokens")
    token_files.write_token_files(docs, path, vocabulary_path())
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in found]
    assert len(found) == len(rows) and ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) for r in found)])[:-1].tolist()
    values = np.random.default_rng(1).integers(0, 300, 9000)
    data = token_files.file_bytes(0, 0, [7], [9000], values)
    assert (token_files.read_file(data)[4] == values).all()
    with pytest.raises(ValueError, match="checksum"):
        token_files.read_file(data[:-600] + bytes(600))


def test_token_files_encode_each_word_once_and_as_the_library_does():
    encoder = token_files.LibraryEncoder(vocabulary_path())
    encoder.encode(pa.array(["sun sun, (sun) sun.\nsun", None, " sun; sun"]))
    assert {unit for unit in encoder.units if "sun" in unit} == {"sun", " sun"}
    rng = random.Random(4)
    parts = [*"aabst12 .,'(\n\t\x1c\x85\xa0é×漢“Бß", " ", " ", "\u3000", "'re", "<|endoftext|>"]
    odd = ["".join(rng.choice(parts[: None if i % 5 == 0 else -1]) for _ in range(i % 50)) for i in range(3000)]
    ids, starts = encoder.encode(pa.array(odd))
    for text, a, b in zip(odd, starts[:-1], starts[1:]):
        assert ids[a:b].tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_packed_ids_come_back_and_repeats_take_little_room():
    rng = np.random.default_rng(3)
    line = rng.integers(0, 65536, 100)
    for ids in (line[:1], np.full(5000, 65535), rng.integers(0, 65536, 3 * token_files.BLOCK + 1), np.tile(line, 200)):
        often = token_files.frequencies(ids)
        sums, blocks = token_files.pack(ids, often)
        assert (token_files.unpack(blocks, len(ids), sums, often) == ids).all()
    assert sum(map(len, blocks)) < len(ids) / 5


def test_mix_comes_near_its_targets(docs, empty, spark):
    rng = random.Random(4)
    many = [(i, "w " * rng.randint(0, 60), "abc"[i % 3] if i % 7 else None) for i in range(3000)]
    found = mixing.mix_sources(spark.createDataFrame(many, "doc_id long, text string, source string"))
    sums = {}
    for r in found.collect():
        key = r.target, r.source_size
        sums[key] = sums.get(key, 0) + r.taken
        assert r.taken <= 3 * r.size
    assert all(abs(taken - target) < 0.02 * target for (target, _), taken in sums.items())
    assert sum(target for target, _ in sums) == pytest.approx(sum(len(t.split()) for _, t, _ in many))
    assert sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    assert mixing.mixed(empty).count() == 0 and mixing.mixed(docs).columns == docs.columns


def test_archives_come_back_and_damage_costs_one_record(spark):
    html = [None, "", "short", "p" * 200, "p" * 200, "é" * 90, "p" * 200]
    pages = spark.createDataFrame([(9 - i, "http://a/\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = shared_path(spark, "archives")
    warc.write_archives(pages, path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {5, 6} and found[5].refers_to == 3
    for i, h in enumerate(html):
        assert found[9 - i].payload_digest == hashlib.sha256((h or "").encode()).hexdigest()
        assert found[9 - i].payload_bytes == len((h or "").encode())
    # Deliberately damaged archives.
    members = [warc.record_bytes({"WARC-Type": "resource"}, bytes([65 + i]) * 500) for i in range(4)]
    hurt = members[0] + members[1][:40] + b"?" + members[1][41:] + members[2] + members[3][:-9]
    items = list(warc.salvage(hurt))
    assert [type(i).__name__ for i in items] == ["Record", "Gap", "Record", "Gap"]
    assert items[1][:2] == (len(members[0]), len(members[0]) + len(members[1])) and items[2].block == b"C" * 500


def test_main_text_leaves_out_what_surrounds_it():
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav><!-- x -->"
        "<div class='content main'><h1>Title &amp; more</h1><p>First   paragraph with <b>bold</b> words,<br>and a line.<p>Second &eacute;"
        " paragraph that is long enough.</div><div id=comments><p>I liked this text a lot, thanks for it.</p></div>"
        "<aside>More</aside><script>var a = '<p>no</p>';</script><footer>End</footer></body></html>"
    )
    assert html_text.main_text(page) == "Title & more\n\nFirst paragraph with bold words, and a line.\n\nSecond é paragraph that is long enough."
    for odd in ("", "<", "<div", "</p></div>", "<script>", "<b>" * 5000, "plain & simple"):
        html_text.main_text(odd)
    assert html_text.main_text("plain &amp; simple") == "plain & simple"


def test_names_and_forms_around_the_main_text_do_not_hide_it():
    text = "<h1>Title</h1><p>A first paragraph that is long enough.</p><p>A second paragraph, just as long.</p>"
    want = "Title\n\nA first paragraph that is long enough.\n\nA second paragraph, just as long."
    side = "<nav><a href=/>Home</a></nav><div class='sidebar'><a href=/b>Another page</a></div>"
    thread = f"<div id='comments'>{'<p>I liked this text a lot, thanks for it.</p>' * 4}</div>"
    for start, end in (("<div class='content has-sidebar'>", "</div>"), ("<div id='no-sidebar'>", "</div>"), ("<form action=/page.aspx>", "</form>"), ("<div class='ad-free'>", "</div>")):
        for inner in (text, f"<article>{text}</article>", f"<main class='content'>{text}</main>"):
            assert html_text.main_text(f"<body>{start}{side}<div>{inner}</div>{end}<footer>End</footer></body>") == want
    for inner in (f"<article>{text}</article>", f"<div>{text}</div>"):
        assert html_text.main_text(f"<body>{side}{inner}{thread}<form>Search this site</form></body>") == want


def test_fingerprints_of_edited_texts_are_alike(docs, rows, empty):
    found = fingerprints.with_next(fingerprints.fingerprints(docs), ["doc_id", "prints"]).select(
        "doc_id", "text", "prints", "next_doc_id", fingerprints.likeness(*map(lambda n: fingerprints.F.col(n), ("prints", "prints"))).alias("same")
    ).collect()
    assert len(found) == len(rows) and {r.same for r in found} == {1.0}
    by_text = {}
    for r in found:
        assert by_text.setdefault(r.text, r.prints) == r.prints
    ids = sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    assert sorted(map(str, zip(ids, [*ids[1:], ids[0]]))) == sorted(str((r.doc_id, r.next_doc_id)) for r in found)
    assert fingerprints.with_next(fingerprints.fingerprints(empty), ["text"]).count() == 0


def test_fingerprints_find_a_passage_wherever_it_stands(spark):
    rng = random.Random(6)
    # Made-up texts without spaces, in Han characters and in letters.
    signs = ["".join(map(chr, range(0x4E00, 0x5200))), "abcdefghijklmnopqrstuvwxyz0123456789"]
    texts = []
    for known in signs:
        passage = "".join(rng.choices(known, k=17))
        texts += [(known[0], "".join(rng.choices(known, k=30 + moved)) + passage + "".join(rng.choices(known, k=30))) for moved in range(9)]
    found = spark.createDataFrame(texts, "kind string, text string").select("kind", fingerprints.winnowed(fingerprints.F.col("text"))["hash"].alias("hashes"))
    common = {}
    for r in found.collect():
        common[r.kind] = common.get(r.kind, set(r.hashes)) & set(r.hashes)
    assert len(common) == 2 and all(common.values())


def test_languages_are_told_apart(spark, docs):
    rng = random.Random(8)
    kinds = {"xx": ["kala", "mato", "pilo", "sata"], "yy": ["strunz", "brecht", "schlimp", "grolf"]}
    # Made-up languages of a few words.
    labelled = [(sentence(rng, words, 30), lang) for lang, words in kinds.items() for _ in range(60)] + [(None, "xx"), ("a", None)]
    models = langid.fit(spark.createDataFrame(labelled, "text string, lang string"))
    found = models.predict(["kala sata mato pilo kala", "grolf strunz schlimp", "", "12 !", "qqqq wwww jjjj vvvv"])
    assert [f[0] for f in found[:4]] == ["xx", "yy", "und", "und"]
    assert [f[3] for f in found] == [True, True, False, False, False]
    with_all = langid.identify(docs, models, docs.columns)
    assert with_all.select("own.*").columns == docs.columns and with_all.count() == docs.count()


def test_other_numbers_of_cores_give_the_same_rows(spark):
    """Files are read in other portions; the made-up texts hold copies, a shared line and large ones."""
    rng = random.Random(9)
    line = "the same fixed line of words stands in one text of every three " * 2
    texts = [sentence(rng, WORDS, rng.choice([5, 30, 400])) for _ in range(300)]
    texts = [t + " " + line if i % 3 == 0 else t for i, t in enumerate(texts)] + texts[:60]
    path = shared_path(spark, "files")
    made = [(i, t, "ab"[i % 7 == 0]) for i, t in enumerate(texts)]
    spark.createDataFrame(made, "doc_id long, text string, source string").repartition(9).write.parquet(path)
    table = spark.read.parquet(path)
    key = "spark.sql.leafNodeDefaultParallelism"
    jobs = {
        "near": lambda: near_dedup.near_duplicates(table).drop("row"),
        "near kept": lambda: near_dedup.drop_near_duplicates(table),
        "prints": lambda: fingerprints.with_next(fingerprints.fingerprints(table), ["text"]).select("doc_id", "next_text"),
        "repeats": lambda: passages.remove_repeats(table).drop("row"),
        "mix": lambda: mixing.mixed(table),
    }
    try:
        for name, job in jobs.items():
            spark.conf.set(key, 2)
            first = job()
            want = sorted(map(str, first.collect()))
            spark.conf.set(key, 16)  # between stages of one run, and for a whole run
            assert sorted(map(str, first.select("*").collect())) == want, name
            assert sorted(map(str, job().collect())) == want, name
    finally:
        spark.conf.unset(key)


def test_many_ranges_keep_the_order_of_ids(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", 100)
    made = [(i * 7 % 101, f"text {i * 7 % 101} of some words") for i in range(101)] + [(None, "no id")]
    rows = fingerprints.fingerprints(spark.createDataFrame(made, "doc_id long, text string"))
    found = {r.doc_id: r.next_text for r in fingerprints.with_next(rows, ["text"]).collect()}
    order = sorted(made, key=lambda r: (r[0] is not None, r[0]))
    assert found == {a[0]: b[1] for a, b in zip(order, [*order[1:], order[0]])}


def test_unclosed_markup_takes_time_in_proportion():
    for part in ("<a ", "<!", "<script", '<a b="', "<script>", "<!--", "</script "):
        start = time.perf_counter()
        html_text.main_text("<p>Some words.</p>" + part * (1_000_000 // len(part)))
        assert time.perf_counter() - start < 3, part


def test_few_long_texts_come_near_their_targets(spark):
    """Made-up sources: in each a few texts hold most of the words."""
    rng = random.Random(4)
    sizes = [(s, rng.choice([3, 20, 60]) if i % 9 else 900 + 70 * i) for s in "abcdef" for i in range(45)]
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes)], "doc_id long, text string, source string")
    have = {s: sum(n for t, n in sizes if t == s) for s in "abcdef"}
    want, weight = {}, dict(zip("abcdef", [1, 2, 3] * 2))
    while True:  # fill the sources that reach their limit, and share what is left among the others
        left = [s for s in have if s not in want]
        rest = sum(have.values()) - sum(want.values())
        share = {s: rest * weight[s] / sum(weight[t] for t in left) for s in left}
        full = {s: 3 * have[s] for s in left if share[s] > 3 * have[s]}
        want |= full or share
        if not full:
            break
    found = mixing.mix_sources(docs).collect()
    taken = dict.fromkeys("abcdef", 0)
    for r in found:
        source = sizes[r.doc_id][0]
        taken[source] += r.taken
        assert abs(r.target - want[source]) < 1e-6 and r.taken <= 3 * r.size
    assert all(abs(taken[s] - want[s]) < 0.05 * want[s] for s in want), (taken, want)


def test_no_documents_have_no_language(spark, empty):
    models = langid.fit(empty)
    assert langid.identify(empty, models, ["doc_id"]).count() == 0
    found = langid.identify(spark.createDataFrame([("some text",)], "text string"), models, ["text"]).first()
    assert (found.own.text, found.lang_pred, found.score, found.accepted) == ("some text", "und", 0.0, False)


def test_segments_are_settled_alike_in_any_batches(monkeypatch):
    monkeypatch.setattr(passages, "CROWD", 3)
    rng = random.Random(6)
    rows = sorted((2 * rng.choice([5, 5, 6, 7, *range(20, 30)]) + 1, rng.randrange(9), 0, i, 0, 100, rng.random() < 0.2) for i in range(300))
    seen, firsts, want = set(), {}, set()
    for anchor, digest, _, row, _, _, cut in rows:
        if cut or (anchor, digest) in seen:
            want.add((row, passages.SETTLED))
        else:
            seen.add((anchor, digest))
            firsts.setdefault(anchor, []).append(row)
    for anchor, found in firsts.items():
        want |= {(row, passages.CROWDED if len(found) > 3 else anchor) for row in found if len(found) > 1}
    for size in (1, 7, 300):
        parts = [[np.array(c) for c in zip(*rows[at : at + size])] for at in range(0, 300, size)]
        found = [b for b in passages._settle(passages._as_batch(p, passages.SEGMENT) for p in parts)]
        assert {(r["row"], r["anchor"]) for b in found for r in b.to_pylist()} == want and sum(b.num_rows for b in found) == len(want)
