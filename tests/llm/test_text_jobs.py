"""Each text operator against a brute-force version on small rows built here,
with nulls, repeated rows, empty tables and clashing extra columns."""

import collections
import hashlib
import json
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import (byte_pairs, line_cleaning, main_text, page_blocks, passage_quality, phrase_fingerprints, private_spans,
                           repeated_passages, sequence_packing, shard_balance, simhash_trie, text_blocks)
from panelcast.llm.sample_pages import PageMaker

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns named like those the operators make, to show that they do not clash.
CLASHING = {"fingerprint": "f", "start": 1, "shard": 2, "n_words": 3, "words": "w", "row": "r", "part": 4, "kind": "k"}


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    bits = ["a", "b", "the x", "é😀", "#c|", "word", "+49 151 2345678", "x@y.example.org", "10.1.2.3", "4111 1111 1111 1111"]
    texts = ["".join(r.choice(bits) + r.choice([" ", " ", "\n", "  ", "\xa0"]) for _ in range(r.randrange(0, 70))) for _ in range(150)]
    long = " ".join(f"w{r.randrange(4000)}" for _ in range(9000))
    # Made-up near copies: one word in forty changed.
    near = [" ".join("changed" if r.random() < 0.025 else w for w in long.split()[:400]) for _ in range(6)]
    texts += ["", None, None, " \n", "a " * 60, long, long, *near, texts[3], texts[3]]
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({k: F.lit(v) for k, v in CLASHING.items()}).repartition(5)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_empty_table_gives_no_rows(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    ranks = byte_pairs.default_ranks()
    model = passage_quality.train(none, labels)
    for result in (byte_pairs.token_ids(none, ranks), sequence_packing.pack(none, sequence_packing.tokenizer_definition()),
                   shard_balance.balanced_shards(none), line_cleaning.clean_lines(none), simhash_trie.near_copies(none),
                   repeated_passages.remove_repeats(none), phrase_fingerprints.edited_fingerprints(none),
                   private_spans.private_spans(none, private_spans.train(none)), passage_quality.with_quality(none, model)):
        assert result.count() == 0


def test_line_measures(docs, rows):
    found = by_id(line_cleaning.clean_lines(docs))
    for doc_id, text in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_line_rules(spark):
    good = "The river rose in the night, and by morning the lower fields were under water.\n" \
           "Nobody had expected it so early in the year."
    texts = [good, good + "\nAll rights reserved.", "Home | News | Sport | Contact | About\n" * 3 + "One line of text stands here, at least.",
             "BUY!! NOW!! THE!! BEST!! OFFER!! OF!! ALL!! TIMES!! IS!! HERE!! TODAY!!", "w$$$ o*** r### d%%% s&&& a$$$ r### e*** b%%% a&&& d***"]
    found = by_id(line_cleaning.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].kept for i in range(5)] == [True, True, False, False, False]
    assert found[1].clean_text == good


def test_menus_of_one_link_per_line(spark):
    menu = "\n".join(["Home", "About us", "Products", "Our team", "Careers", "News & Events", "Press", "Contact", "Help", "Log out"] * 2)
    text = ("Baking bread\n\nWhat you need\n\nA simple loaf takes little more than an hour, most of it waiting.\n"
            "Put these on the table:\nflour\nwater\nyeast\nsalt\nolive oil\nbaking paper\n"
            "Method\n- mix\n- knead\n- wait\n- shape\n- bake\n  Let the loaf cool before you cut it.")
    rows = enumerate([menu, text, f"{menu}\n\n{text}", menu.replace("\n", "\r\n\r\n")])
    found = by_id(line_cleaning.clean_lines(spark.createDataFrame(list(rows), "doc_id long, text string")))
    assert [found[i].clean_text for i in range(4)] == ["", text.replace("\n\n", "\n"), text.replace("\n\n", "\n"), ""]
    assert found[1].kept and not found[0].kept and not found[3].kept


PRIVATE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    luhn = sum(sum(divmod(int(c) * (i % 2 + 1), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in hit.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_private_spans_of_fixed_form(docs, rows):
    found = by_id(private_spans.private_spans(docs, private_spans.train(docs)))
    for doc_id, text in rows:
        expected = [(k, m.start(), m.end()) for k, p in PRIVATE.items() for m in re.finditer(p, text or "") if holds(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in found[doc_id].base] == expected


def test_private_spans_by_weak_supervision(spark):
    # Made-up keys and names.
    key = hashlib.sha1(b"invented").hexdigest()
    texts = [f'He set token = "{key}" there.', "A state-of-the-art-2020-machine stood there.", "Write to Mrs. Maria Lindqvist today.", None]
    texts += [f'password: "{hashlib.sha1(bytes([i])).hexdigest()}"' for i in range(30)] + ["see the plan-for-the-year-2021-again"] * 30
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in private_spans.mask_private(df, private_spans.train(df)).collect()}
    assert masked[0] == 'He set token = "<secret>" there.' and masked[1] == texts[1] and masked[3] is None
    assert masked[2] == "Write to Mrs. <name> today."


def test_names_and_short_secrets_by_the_words_before_them(spark):
    # Made-up names and passwords.
    private = {
        "Contact: Kevin Miller for help.": "Contact: <name> for help.", "Dear Kevin Miller, hello.": "Dear <name>, hello.",
        "Signed,\nOlga Petrova": "Signed,\n<name>", "My name is Kevin Miller.": "My name is <name>.",
        "password: Sommer2024.": "password: <secret>.", "db_password=Sommer2024 there": "db_password=<secret> there",
        '{"pwd": "p@ssw0rd"}': '{"pwd": "<secret>"}', "The password is hunter22 now": "The password is <secret> now"}
    public = ["Contact Customer Service today.", "Dear Sir, the token economy of 2021 grew.", "Use auth/v1beta2 and OAuth 2.0 here."]
    df = spark.createDataFrame(list(enumerate([*private, *public])), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in private_spans.mask_private(df, private_spans.train(df)).collect()}
    assert [masked[i] for i in range(len(masked))] == [*private.values(), *public]


def test_byte_pairs_equal_the_library_and_decode(docs, rows):
    ranks = byte_pairs.default_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_pairs.token_ids(docs, ranks))
    for doc_id, text in rows:
        assert found[doc_id].ids == library.encode_ordinary(text or "") and bytes(found[doc_id].decoded) == (text or "").encode()
    word = "abra" * 5000
    assert byte_pairs.merge(word.encode(), ranks) == library.encode_ordinary(word)


def test_packing(docs, rows):
    definition = sequence_packing.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    pieces = sequence_packing.pack(docs, definition, length=256).toPandas().sort_values(["sequence_id", "offset"])
    sequences = pieces.groupby("sequence_id")
    assert (sequences.length.cumsum() - pieces.length == pieces.offset).all() and sequences.length.sum().max() <= 256
    assert pieces.sequence_id.nunique() <= 1.1 * pieces.length.sum() / 256 + 1
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4").tobytes()
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() * 4 == len(ids) and (len(own) == 1 or (own.length.iloc[1:] == 256).all())
        assert [zlib.crc32(ids[4 * s:4 * (s + n)]) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
        assert np.concatenate(own.ids.tolist()).astype("<u4").tobytes() == ids


def test_merge_ranks_give_the_tokenizers_ids():
    definition = sequence_packing.tokenizer_definition()
    library, encode = Tokenizer.from_str(definition), sequence_packing._encoder(definition)
    library.encode_special_tokens = True
    r, bits = random.Random(9), ["a", "the", "'s", "'S", " ", "  ", "\n", "\r\n", "\t", "\xa0", "é", "日本", "😀", "١٢", "12", "½", "<|endoftext|>", "...", "_", "\x85"]
    for _ in range(2000):
        text = "".join(r.choices(bits, k=r.randrange(12)))
        assert encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
    other = json.loads(definition)
    other["pre_tokenizer"]["add_prefix_space"] = True
    assert sequence_packing.merge_ranks(json.dumps(other)) is None
    assert sequence_packing._encoder(json.dumps(other))("a b") == np.array(library.encode(" a b").ids, dtype="<u4").tobytes()


def test_fullest_open_sequence_closes_first():
    open_ = sequence_packing.OpenSequences(10, most_open=2)
    assert [open_.place(n) for n in (4, 7, 9, 1, 6)] == [(0, 0), (1, 0), (2, 0), (1, 7), (0, 4)]


def test_shards(docs, rows):
    placed = by_id(shard_balance.balanced_shards(docs, shards=3))
    groups, loads, slots = collections.defaultdict(set), collections.Counter(), collections.defaultdict(list)
    for doc_id, text in rows:
        r = placed[doc_id]
        assert r.size == len((text or "").encode()) + 1 and r.text_crc32 == zlib.crc32((text or "").encode())
        groups[text or ""].add(r.shard)
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    # Shards differ by less than the largest group of equal texts.
    largest = max(sum(len((t or "").encode()) + 1 for _, t in rows if (t or "") == text) for text in groups)
    assert max(loads.values()) - min(loads.values()) <= largest and len(loads) == 3
    assert all(len(g) == 1 for g in groups.values()) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_balance.least_loaded([(0, 5), (1, 4), (2, 3), (3, 3), (4, 3)], 2) == {0: 0, 1: 1, 2: 1, 3: 0, 4: 1}


def test_simhash_groups(docs, rows):
    prints = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in range(len(prints)):
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == group:
            break
        group = new
    found = by_id(simhash_trie.near_copies(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_trie_join_equals_all_pairs():
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(0, 2**63, 8)]
    prints = []
    for _ in range(300):
        value = base[rng.integers(8)]
        for bit in rng.integers(0, 64, rng.integers(0, 8)):
            value ^= 1 << int(bit)
        prints.append(value)
    prints = np.unique(np.array(prints, dtype=np.uint64))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    label = np.arange(len(prints))
    while not np.array_equal(label, new := np.where(near, label[None], len(prints)).min(axis=1)):
        label = new
    assert np.array_equal(label, simhash_trie.trie_links(prints, 4, pairs_at_once=50))
    # Two tries side by side: no link leads from one to the other.
    both = simhash_trie.trie_links(np.concatenate([prints, prints]), 4, np.array([0, len(prints)]))
    assert np.array_equal(both, np.concatenate([label, label + len(prints)]))


def test_trie_join_prunes_most_pairs(monkeypatch):
    prints = np.unique(np.random.default_rng(2).integers(0, 2**64, 20_000, dtype=np.uint64))
    compared, compare = [], simhash_trie.near_members

    def counted(all_prints, leaves, max_bits):
        compared.append(int(((leaves[:, 1] - leaves[:, 0]) * (leaves[:, 3] - leaves[:, 2])).sum()))
        return compare(all_prints, leaves, max_bits)

    monkeypatch.setattr(simhash_trie, "near_members", counted)
    simhash_trie.trie_links(prints, 4)
    assert 0 < sum(compared) < len(prints) ** 2 / 2 / 2


def test_rows_without_id_link_others(spark, monkeypatch):
    # Made-up fingerprints: 0 and 255 are linked only through 15, whose row has no id.
    found = spark.createDataFrame([(4, 0), (None, 15), (7, 255), (9, -1), (None, 1 << 40), (5, 255)], "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash_trie, "fingerprints", lambda *_: found)
    rows = [(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in simhash_trie.near_copies(found).collect()]
    assert set(rows) == {(4, 0, 4), (None, 15, 4), (7, 255, 4), (5, 255, 4), (9, 2**64 - 1, 9), (None, 1 << 40, 4)}


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_hot_join_keys_lose_no_link(spark, block_rows):
    # Made-up fingerprints that agree in their upper bits.
    prints = np.unique(np.random.default_rng(3).integers(0, 2**14, 60))
    table = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    links = [tuple(r) for r in simhash_trie.fingerprint_links(table, 2, block_rows).collect()]
    group = {int(p): int(p) for p in prints}
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    label = simhash_trie.trie_links(prints.astype(np.uint64), 2)
    assert group == {int(p): int(prints[label[i]]) for i, p in enumerate(prints)}


@pytest.mark.parametrize("width", [3, 20])
def test_repeated_passages(docs, rows, width):
    seen, expected = set(), {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - width + 1):
            run = tuple(words[i:i + width])
            if run in seen:
                gone[i:i + width] = [True] * width
            seen.add(run)
        expected[doc_id] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    found = by_id(repeated_passages.remove_repeats(docs, width))
    assert {i: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for i, r in found.items()} == expected
    assert all(found[i].text == t for i, t in rows if not expected[i][1]) and found[0].fingerprint == "f"


def test_phrase_fingerprints(docs, rows):
    found = by_id(phrase_fingerprints.edited_fingerprints(docs))
    texts = [t or "" for _, t in rows]
    for (doc_id, _), text, following in zip(rows, texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        own, other = (phrase_fingerprints.Phrases().read(t.encode()).signature() for t in (text, edited))
        r = found[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (own.tobytes().hex(), other.tobytes().hex())
        assert r.near_edited == pytest.approx(phrase_fingerprints.likeness(own, other)) and 0 <= r.near_next <= 1


def test_phrase_set_is_that_of_lz78():
    text, phrases, current = b"abababaabbbabaabba" * 9, set(), b""
    for byte in text:
        current += bytes([byte])
        if current not in phrases:
            phrases.add(current)
            current = b""
    assert len(phrase_fingerprints.Phrases().read(text).entries) == len(phrases)


def test_quality_on_held_out_documents(spark):
    r = random.Random(1)
    def text(good):
        clean = " ".join("".join(r.choices("etaoinshr", k=r.randint(2, 9))) for _ in range(r.randint(20, 300))).capitalize() + "."
        return clean if good else clean + "\n" + " ".join(w + r.choice(["***", "$$$", "%%%"]) for w in clean.split())
    data = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)] + [(1000, None, None), (1001, "", 1)]
    df = spark.createDataFrame(data, "doc_id long, text string, quality int")
    scored = passage_quality.with_quality(df, passage_quality.train(df.drop("quality"), df.drop("text")))
    tested = scored.filter(passage_quality.held_out(F.col("doc_id"))).filter("quality IS NOT NULL").collect()
    assert len(tested) > 100 and np.mean([(x.quality_score >= 0.3) == bool(x.quality) for x in tested]) > 0.95
    assert all(0 <= x.quality_score <= 1 for x in scored.collect())


def test_attention_gradients():
    rng = np.random.default_rng(0)
    model, x, starts, label = passage_quality.AttentionModel.new(), rng.normal(size=(6, passage_quality.N_FEATURES)), np.array([0, 4]), np.array([1.0, 0.0])
    loss = lambda: -np.mean(np.log(np.where(label == 1, p := model.forward(x, starts)["p"], 1 - p)))
    for name, grad in model.gradients(x, starts, label).items():
        at = tuple(0 for _ in grad.shape)
        before = loss()
        model.weights[name][at] += 1e-5
        assert (loss() - before) / 1e-5 == pytest.approx(grad[at], abs=1e-4)
        model.weights[name][at] -= 1e-5


def test_page_blocks_read_broken_markup():
    page = '<body><div class="main-text"><p>One<br>two &amp; <b>three<p>Four</div><script>var t="</p>";</script><li>x<li>y &am'
    assert [t for _, t in page_blocks.blocks(page)] == ["One two & three", "Four", "x", "y &am"]
    assert page_blocks.blocks(page)[0][0] == ("body", "div", ".main", ".text", "p") and page_blocks.blocks("") == []


def test_main_text_of_unseen_pages(spark):
    maker, data = PageMaker(4242), []
    for i in range(120):
        html = maker.page()
        main = "".join(re.findall(r'<\w+ data-main="1">.*?</\w+>', html, re.S))
        data.append((i, None, html, "\n".join(t for _, t in page_blocks.blocks(main))))
    data.append((900, "http://example.org", None, ""))
    df = spark.createDataFrame(data, "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in main_text.main_text(df, main_text.trained_labeller()).collect()}
    assert np.mean([found[i].text == text for i, _, _, text in data]) > 0.95
    assert found[900].text == "" and found[900].n_chars == 0


def test_pipeline(spark, data_root):
    import corpus_pipeline
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.count() > 0 and len(corpus_pipeline.STAGES) == 5


def test_one_row_stays_of_near_copies_with_repeated_and_null_ids(spark):
    import corpus_pipeline
    r = random.Random(3)
    a, b, c, d, e = (" ".join(f"w{r.randrange(5000)}" for _ in range(60)) for _ in range(5))
    # Made-up documents: landed twice, copied under a null id, only under null ids, and two texts under one id.
    rows = [(1, a), (1, a), (None, a), (7, a), (None, b), (None, b), (4, c), (4, d), (None, e), (3, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter([(1, a), (None, b), (4, c), (4, d), (3, e)])


def test_words_that_begin_passages_share_first_letters():
    """A node's branches are searched in turn, so the root must have few."""
    passages = {f"first{i} second{i} third".encode(): (0, 3 * i) for i in range(1000)}
    finder = repeated_passages.PassageFinder(passages)
    words = text_blocks.words_of([b"x first7 second7 third first8 second9 third"])
    letters = finder.spelled(words.hash)
    assert finder.repeated(1, letters).tolist() == [False, True, True, True, False, False, False]
    begin = finder.spelled(text_blocks.words_of([b"first%d" % i for i in range(1000)]).hash)
    assert len(set(begin[:, 0].tolist())) < 40
