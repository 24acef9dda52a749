"""Language, collocations and the filter audit against brute force, on rows
built here with nulls, copies, odd characters and clashing columns."""

import collections
import itertools
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from panelcast.llm import collocations, cross_parsing, filter_audit, queries, text_tries

CLASHING = {"part": 1, "key": "k", "a": "x", "n": 2, "range": 3, "first_id": 4, "lang_pred": "x", "score": "s", "passage": "p", "phrase": "q"}
WORDS = {"en": "the river house under morning with stone".split(), "de": "straße über haus wächter morgen nicht stein".split(),
         "fr": "maison forêt été rivière matin pierre où".split()}


@pytest.fixture(scope="module")
def rows():
    r = random.Random(11)
    def text(lang):
        words = [r.choice(WORDS[lang]) if r.random() < 0.8 else "".join(r.choices(WORDS[lang][0] + "aeiou", k=5)) for _ in range(r.randrange(1, 160))]
        return "".join(w.upper() + r.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " $ "]) if r.random() < 0.05 else w + " " for w in words)
    found = [(i, lang, text(lang)) for i in range(240) for lang in [r.choice(list(WORDS))]]
    long = " ".join(r.choice(WORDS["en"]) for _ in range(30_000))
    odd = ["", None, " \n.", "1234 ٣ ½", "日本語", "x", "a " * 5000, long, long, "river", "riverbed", "river bed", found[3][2], found[3][2], found[5][2] + "!"]
    found += [(1000 + i, None if i % 4 == 0 else "en", t) for i, t in enumerate(odd)]
    # Made-up rows with repeated and missing ids.
    return found + [found[7], (None, "de", found[3][2]), (None, None, "only here"), (None, "fr", "only here"), (5, "en", found[200][2])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    return df.withColumns({k: F.lit(v) for k, v in CLASHING.items()}).repartition(6)


def test_languages_of_held_out_documents(docs, rows):
    found = cross_parsing.with_language(docs, cross_parsing.train(docs))
    assert set(found.columns) == {"doc_id", "lang", "text", *CLASHING}
    answers = found.collect()
    assert len(answers) == len(rows)
    tested = [r.lang_pred == r.lang for r in answers if r.doc_id is not None and r.doc_id < 1000 and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert len(tested) > 30 and sum(tested) / len(tested) > 0.95
    for r in answers:
        assert 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))


def test_phrases_are_the_longest_in_the_reference():
    reference = "the river ran under the old stone bridge"
    model = cross_parsing.LanguageModel((("en", reference.encode()), ("de", "über alte brücken".encode())))
    r, texts = random.Random(2), ["", "x", "zzz", "the old river", "Über 100 alte"]
    texts += ["".join(r.choices("theriv sonbü?", k=r.randrange(1, 3000))) for _ in range(30)]
    parser = cross_parsing.Parser(model)
    counts = parser.phrases([cross_parsing.letters(t) for t in texts])
    for text, found in zip(texts, counts):
        data = cross_parsing.letters(text).tobytes()
        for (_, known), n in zip(model.references, found):
            expected = 0
            for segment in (data[i:i + cross_parsing.SEGMENT] for i in range(0, len(data), cross_parsing.SEGMENT)):
                while segment:
                    length = next((k for k in range(len(segment), 0, -1) if segment[:k] in known), 1)
                    segment, expected = segment[length:], expected + 1
            assert n == expected


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "some text")], "doc_id long, lang string, text string")
    found = cross_parsing.with_language(docs, cross_parsing.train(docs)).first()
    assert (found.lang_pred, found.score) == ("und", 0.0)


def strongest(rows, longest, at_least, top):
    """Collocations by counting every phrase in a dictionary."""
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        longer = collections.Counter()
        for p, a in chosen.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        ranked = []
        for p, a in chosen.items():
            if 100 * longer[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("longest, at_least, top", [(3, 10, 2000), (4, 2, 50), (2, 3, 7)])
def test_collocations(docs, rows, longest, at_least, top):
    found = collocations.collocations(docs, longest, at_least, top=top).collect()
    assert sorted(map(tuple, found)) == strongest(rows, longest, at_least, top) and found


def test_equal_passages_give_equal_chunks():
    r = random.Random(3)
    passage = " ".join(f"w{r.randrange(900)}" for _ in range(600))
    _, alone = collocations.chunks([passage.encode()], 2)
    _, inside = collocations.chunks([f"something before {passage} and after".encode()], 2)
    assert len(set(alone) & set(inside)) >= len(alone) - 2 > 5


def test_trie_holds_each_text_once():
    r, trie = random.Random(4), text_tries.RadixTrie()
    texts = ["".join(r.choices("ab", k=r.randrange(9))).encode() for _ in range(400)]
    for text in texts:
        node = trie.at(text)
        node[2] = (node[2] or 0) + 1
    assert sorted(trie.values()) == sorted(collections.Counter(texts).values())


def test_ranges_of_texts_with_a_long_common_start(spark):
    texts = [("licence " * 300) + f"{i:04d}" + "x" * 50 for i in range(400)] + ["y" * 90_000, ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    starts = text_tries.range_starts(df, 8, len(texts))
    assert starts == sorted(starts) and len(starts) >= 5


def audit(rows, labels):
    first = {}
    for doc_id, _, text in rows:
        first[text or ""] = min(first.get(text or "", float("inf")), float("inf") if doc_id is None else doc_id)
    parts = collections.defaultdict(list)
    for doc_id, lang, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {name for name, fails in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)), first[text] < (float("inf") if doc_id is None else doc_id))) if fails}
        parts[lang or ""].append((failed, *labels.get(doc_id, (0, 0))))
    for part, docs in parts.items():
        steps, shapley = [], collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                shapley[name] += len(gone)
                steps.append((name, ("".join(order), step, len(left), len(gone), sum(name in d[0] for d in docs) - len(gone),
                                     sum(d[0] == {name} for d in docs), sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone))))
        yield from ((part, *values, shapley[name]) for name, values in steps)


def test_filter_interactions(spark, docs, rows):
    marks = {i: (i % 3 % 2, int(i % 7 == 0)) for i in range(0, 1010, 2)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(None, 1, 1), (9999, None, 1), (3, None, None), (4, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.failed_filters(docs), labels).collect()
    assert sorted(map(tuple, found)) == sorted(audit(rows, marks))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert cross_parsing.with_language(none, cross_parsing.train(none)).count() == 0
    assert collocations.collocations(none).count() == 0
    assert filter_audit.interactions(filter_audit.failed_filters(none), labels).count() == 0


def test_queries_of_a_folder(spark, docs, rows, tmp_path):
    """The jobs return the same as the operators they apply."""
    docs.select("doc_id", "lang", "text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    languages = queries.predicted_languages(spark, str(tmp_path))
    assert languages.columns == ["doc_id", "held_out", "lang_pred", "score"]
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in languages.collect())
    assert sorted(map(tuple, queries.ranked_collocations(spark, str(tmp_path)).collect())) == strongest(rows, 3, 10, 2000)
    assert sorted(map(tuple, queries.filter_interactions(spark, str(tmp_path)).collect())) == sorted(audit(rows, {1: (1, 0)}))
