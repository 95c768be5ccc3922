"""Each operator on small invented rows, odd ones included, against plain Python or exact expectations."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from jobsift.llm import decontaminate
from jobsift.llm.components import components
from jobsift.llm.decontaminate import with_leaks
from jobsift.llm.language import language_of, learn_prototypes
from jobsift.llm.line_rules import clean_documents
from jobsift.llm.passage_quality import learn_quality, quality_score
from jobsift.llm.repeated_passages import chunks, cut_repeats, find_repeats, longest_reach
from jobsift.llm.secret_filter import find_candidates, frequent_words, judge_candidates, learn_filter, scan_documents
from jobsift.llm.shards import shard_documents
from jobsift.llm.similar_sets import one_of_each, similar_documents
from jobsift.llm.source_mix import mix_sources
from jobsift.llm.url_rules import judge_urls
from jobsift.llm.words import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, size string, shard string, cleaning_note string"


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(words))


def base_texts():
    """A hub of near copies, chains through it, short, empty, null, repeated and very long texts."""
    draw = random.Random(3)
    hub = prose(1, 150).split()
    texts = [" ".join(hub), " ".join(hub).upper(), None, "", " \n\t ", "one", "one", "a b c d e", prose(9, 60_000)]
    for _ in range(60):
        copy = list(hub)
        for _ in range(draw.randint(1, 9)):
            copy[draw.randrange(len(copy))] = "w%d" % draw.randrange(10**6)
        texts.append(" ".join(copy[: draw.randint(120, 150)]))
    return texts + [prose(k, 40) + " " + " ".join(hub[:30]) for k in range(20, 50)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "x", "y", "z") for i, text in enumerate(base_texts())]
    rows += [rows[5], (None, "no number here at all", "s1", None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def shingle_set(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equal_a_comparison_of_all_pairs(docs):
    sets = {row.doc_id: shingle_set(row.text) for row in docs.collect() if row.doc_id is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect() if r.doc_id is not None}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert 1 < len(set(group.values())) < len(group)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group.values()))


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_line_rules_count_as_plain_python_does(spark, docs):
    texts = ["a b c d e f a b c d e g h i j k l m", "x y z\nx y z\n\n x y z", "w ### && | <b>", "é ü a\x0bb\x85c " * 3]
    texts += ["go go go go go go go go go go go", "Home | News | About | Contact\n" + prose(4, 60) + ".", "ab!! " * 40]
    odd = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in clean_documents(odd).collect():
        text, c = row.text or "", row.cleaning
        words = WORD.findall(text)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words) == want
        assert c.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (c.kept and c.base_failed)
        if text.startswith("Home |"):
            assert c.kept and c.clean_text == text.split("\n")[1]
        if text.startswith("ab!!"):
            assert not c.kept


def test_address_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block"), (None, "/", "block")]
    urls = {
        "http://WWW.Example.org/es/1?q": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/19#x": ("example.org", "/en/19", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "ftp://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, "://"])], "page_id long, url string, Host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = judge_urls(pages, table).collect()
    assert len(found) == len(urls) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in found)
    assert {r.verdict for r in judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_mix_meets_its_targets(spark, docs):
    rows = [(i, prose(i, 5 + i % 90), f"s{i % 5}") for i in range(900)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mixed) == 900
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    odd = mix_sources(docs).collect()
    assert len(odd) == docs.count() and all(0 <= r.copies <= 2 for r in odd)
    assert mix_sources(docs.limit(0)).count() == 0


def test_shards_are_balanced_and_keep_equal_texts_together(spark, docs):
    rows = [(i, prose(i % 2500, 3 + i % 2500 % 40)) for i in range(3000)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    loads, slots, home = Counter(), {}, {}
    for r in placed:
        loads[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert home.setdefault(r.text, r.shard) == r.shard
    assert len(placed) == 3000 and max(loads.values()) - min(loads.values()) <= 8
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert shard_documents(docs).count() == docs.count() and shard_documents(docs.limit(0)).count() == 0


def test_repeated_passages_are_found_and_cut_once(spark, docs):
    shared = prose(77, 60)
    rows = [(i, f"{prose(100 + i, 30 + i)} {shared} é{prose(200 + i, 40)}") for i in range(6)] + [(9, prose(300, 200)), (9, prose(300, 200)), (10, None), (None, shared)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_repeats(table).collect()
    assert {r.doc_id for r in found} == set(range(6)) and {r.first_doc_id for r in found} == {0}
    texts = dict(rows)
    for r in found:
        assert texts[r.doc_id].encode()[r.start : r.start + r.bytes].decode() in shared
    left = cut_repeats(table)
    assert left.columns == table.columns and left.count() == len(rows)
    middle = shared[150:200]
    assert [r.doc_id for r in left.collect() if middle in (r.text or "") and r.doc_id is not None] == [0]
    assert find_repeats(docs.limit(0)).count() == 0


def test_every_passage_of_51_to_60_words_is_found_to_its_ends(spark):
    shared = {k: prose(10_000 + k, 51 + k % 10) for k in range(2000)}
    rows = [(k + n * 5000, f"{prose(20_000 + k + n * 5000, 40)} {text} {prose(40_000 + k + n * 5000, 40)}") for k, text in shared.items() for n in (0, 1)]
    texts = dict(rows)
    found = find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        passage = texts[r.doc_id].encode()[r.start : r.start + r.bytes].decode()
        # By chance, a short word next to the passage is the same in both texts too.
        assert shared[r.doc_id % 5000] in passage and r.bytes < len(shared[r.doc_id % 5000]) + 12
        assert r.first_doc_id == r.doc_id % 5000 and r.is_first == (r.doc_id < 5000)


def test_passages_equal_a_search_for_every_run_of_words(spark):
    """Earlier documents hold parts of the passages, and texts draw on few words, so that chance repeats abound."""
    draw = random.Random(8)
    known = prose(5, 60).split()
    passages = [draw.choices(known, k=draw.randint(16, 60)) for _ in range(30)]
    texts = [draw.choices(known, k=20) + p[: len(p) // 2] + draw.choices(known, k=20) for p in passages]
    texts += [draw.choices(known, k=30) + p + draw.choices(passages)[0] + draw.choices(known, k=9) for p in passages * 3]
    texts = [" ".join(words) for words in texts] + ["  ".join(passages[0]), " ".join(known), ""]
    places = {}
    for k, text in enumerate(texts):
        spans = [m.span() for m in WORD.finditer(text)]
        for start, _ in spans:
            for _, end in spans:
                if 80 <= end - start < 100:
                    places.setdefault(text[start:end], []).append((k, start))
    want = {k: set() for k in range(len(texts))}
    for run, found in places.items():
        for k, start in found if len(found) > 1 else []:
            want[k].update(range(start, start + len(run)))
    got = {k: set() for k in range(len(texts))}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_repeats(table).collect():
        got[r.doc_id].update(range(r.start, r.start + r.bytes))
    assert got == want and any(want.values())


def test_repeats_without_spaces_and_of_one_letter(spark):
    draw = random.Random(4)
    letters = ["".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(60)) for _ in range(5)]
    rows = [(1, letters[0] + letters[1] + letters[2]), (2, letters[3] + letters[1] + letters[4]), (3, "-" * 5000), (4, "x " + "-" * 3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    found = {(r.doc_id, r.is_first): texts[r.doc_id].encode()[r.start : r.start + r.bytes].decode() for r in find_repeats(table).collect()}
    assert found[1, True] == found[2, False] == letters[1]
    assert len(found[4, False]) > 2900
    assert len(cut_repeats(table).where("doc_id = 2").first().text) == 120


def test_chunks_are_few_and_every_passage_holds_one():
    text, reach = prose(12, 3000).encode(), longest_reach(80)
    ((_, starts, sizes, digests),) = chunks([text], reach)
    assert len(starts) < len(text) / 15
    known = set(zip(starts.tolist(), sizes.tolist(), digests.tolist()))
    found = set()
    for numbers, starts, sizes, digests in chunks([text[at : at + 80] for at in range(5000)], reach):
        for at, start, size, digest in zip(numbers.tolist(), starts.tolist(), sizes.tolist(), digests.tolist()):
            assert start + size <= 80
            found.update([at] if (at + start, size, digest) in known else [])
    assert found == set(range(5000))


def test_lines_of_one_or_two_letters_are_repeats(spark):
    # Rules between sections, made up for this test; each length stands in two texts, at different places.
    rules = [(mark * 100)[: 84 + k] for k, mark in enumerate(["-", "=", "*", "~", "_", "+", ".", "-=", "*-", "=+", "_-", "~."])]
    rows = [(k + n * 100, f"{prose(500 + k + n * 100, 10 + 7 * n)} {rule} {prose(800 + k + n * 100, 9)}") for k, rule in enumerate(rules) for n in (0, 1)]
    found = find_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.first_doc_id) for r in found.collect()} == {(doc_id, doc_id % 100) for doc_id, _ in rows}


def test_leaks_need_question_and_answer(spark):
    question, answer = prose(5, 30), prose(6, 8)
    items = spark.createDataFrame([(1, question, None), (2, question, answer), (3, None, None), (None, "a b c", None)], "item_id long, question string, answer string")
    texts = [f"{prose(7, 500)} {question.upper()} {prose(8, 90)}", f"{question} {answer}", prose(11, 300), "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in with_leaks(table, items).collect()}
    assert found == {0: [1], 1: [1, 2], 2: [], 3: [], 4: []}
    assert all(r.leaks == [] for r in with_leaks(table, items.limit(0)).collect())


def cut_items():
    """Items of many lengths, some with repeated words, and texts that quote a part of each."""
    draw = random.Random(12)
    common = prose(70, 40).split()
    items, texts = [], []
    for k in range(150):
        words = [draw.choice(common) if draw.random() < 0.5 else f"r{draw.randrange(10**6)}" for _ in range(draw.randint(3, 60))]
        words = words[:4] * draw.randint(2, 4) + words if k % 10 == 0 else words
        items.append((k, " ".join(words), None if k % 3 else prose(k + 300, draw.randint(1, 9))))
        kept = words[round(len(words) * draw.choice([0, 0, 0.1, 0.2])) :][: round(len(words) * draw.choice([0.7, 0.8, 0.85, 1]))]
        texts.append(f"{prose(k + 600, 50)} {' '.join(kept)} {items[-1][2] or ''} {prose(k + 900, 50)}")
    return items, texts


def test_leaks_equal_the_overlap_check_of_every_item(spark, monkeypatch):
    items, texts = cut_items()
    index = decontaminate.ItemIndex(items)
    expected = {}
    for doc_id, text in enumerate(texts):
        words, step = word_hashes(text), index.longest
        passages = [words[start : start + 2 * step] for start in range(0, max(1, len(words) - step), step)]
        passes = lambda parts: any(all(decontaminate.overlap(part, x) >= 0.75 for part in parts) for x in passages)
        expected[doc_id] = [item for item, parts in zip(index.ids, index.parts) if passes(parts)]
    assert 50 < sum(map(len, expected.values())) < 150
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id long, question string, answer string")
    at_once = {r.doc_id: r.leaks for r in with_leaks(table, asked).collect()}
    assert {doc_id: [x.item_id for x in leaks] for doc_id, leaks in at_once.items()} == expected
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", 60)
    in_parts = {r.doc_id: r.leaks for r in with_leaks(table, asked).collect()}
    rounded = lambda found: {d: [(x.item_id, round(x.score, 6), x.question_overlap) for x in leaks] for d, leaks in found.items()}
    assert rounded(in_parts) == rounded(at_once)


def test_language_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "vwxyzé"}
    make = lambda lang, k: " ".join("".join(random.Random(k * 99 + i).choices(letters[lang], k=5)) for i in range(12))
    known = spark.createDataFrame([(k, make(lang, k), lang) for lang in letters for k in range(20)] + [(99, "abc", None)], "doc_id long, text string, lang string")
    identify = language_of(learn_prototypes(known))
    asked = spark.createDataFrame([(make("aa", 500), "aa"), (make("bb", 501), "bb"), ("12 !", "und"), (None, "und"), ("", "und")], "text string, want string")
    for r in asked.select("want", identify("text").alias("f")).collect():
        assert r.f.lang_pred == r.want and 0 <= r.f.score <= 1
    assert {r[0].lang_pred for r in asked.select(language_of({})("text")).collect()} == {"und"}


def test_quality_is_learned_from_document_labels(spark):
    junk = " ".join(x + "###" for x in prose(3, 50).split())
    rows = [(k, prose(k, 200) + (" " + junk if k % 2 else ""), 1 - k % 2) for k in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = learn_quality(table.select("doc_id", "text"), table.where("doc_id < 60").select("doc_id", "label"))
    held = table.where("doc_id >= 60").select("label", quality_score(model)("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == bool(r.label) for r in held]) >= 0.9
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(model)("text")).collect())
    assert learn_quality(table, table.select("doc_id", "label").limit(0)) is None


def test_secrets_are_told_from_false_alarms(spark):
    # The credentials are made up for this test.
    key = lambda k: "".join(random.Random(k).choices("0123456789abcdef", k=40))
    rows = [(key(k), "p", 'token = "' if k % 2 else "commit ", '"' if k % 2 else " ", bool(k % 2)) for k in range(200)]
    findings = spark.createDataFrame(rows, "candidate string, path string, before string, after string, is_secret boolean")
    texts = [(1, "p", f'see token = "{key(900)}" here'), (2, "p", f"see commit {key(901)} here"), (3, None, None), (4, None, "")]
    found = find_candidates(spark.createDataFrame(texts, "doc_id long, path string, text string"))
    judged = {r.doc_id: r.is_secret for r in judge_candidates(found, learn_filter(findings, []), []).collect()}
    assert judged == {1: True, 2: False}


def test_short_and_digit_free_values_of_credentials_are_candidates(spark):
    # The credentials are made up for this test.
    texts = {
        'x password = "hu!ter" y': ["hu!ter"],
        "API_KEY=QwErTyUiOpAsDfGhJk": ["QwErTyUiOpAsDfGhJk"],
        '{"db_password": "a b", "user": "me"}': ["a b"],
        "url: pwd=k9;": ["k9"],
        "password: str = 'pw'": ["str", "pw"],
        f'token = "{"0a" * 20}"': ["0a" * 20],
        "note: plain = words, and the key is here": [],
    }
    rows = spark.createDataFrame([(i, "p", text) for i, text in enumerate(texts)], "doc_id long, path string, text string")
    found = [(r.doc_id, r.candidate) for r in find_candidates(rows).orderBy("doc_id", "start").collect()]
    assert found == [(i, value) for i, values in enumerate(texts.values()) for value in values]


def test_secret_scan_without_findings_and_of_an_empty_table(spark):
    # The credential is made up for this test.
    rows = spark.createDataFrame([(1, "p", 'password = "hu!ter"'), (2, None, None)], "doc_id long, path string, text string")
    none = spark.createDataFrame([], "candidate string, path string, before string, after string, is_secret boolean")
    assert [(r.doc_id, r.score, r.is_secret) for r in scan_documents(rows, none).collect()] == [(1, None, None)]
    assert scan_documents(rows.limit(0), none).count() == 0


def test_frequent_words_are_the_first_of_all_parts(spark):
    counts = Counter({"".join(random.Random(k).choices("abcdefgh", k=6)): 1 + k % 40 for k in range(400)})
    texts = [(" ".join(word for word, n in counts.items() if n > k),) for k in range(40)]
    want = sorted((word for word, n in counts.items() if n > 1), key=lambda word: (-counts[word], word))
    assert frequent_words(spark.createDataFrame(texts, "text string"), 50) == want[:50]
