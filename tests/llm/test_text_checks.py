import functools
import os
import re
from collections import Counter

from opsledger.llm import language_id, license_scan
from opsledger.llm.queries import document_languages


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = document_languages(spark, sf001).join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert len(found) > 100 and sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_of_odd_texts(spark, documents, odd_texts):
    learned = language_id.learn_profiles(spark.createDataFrame(
        [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("le chat", None)],
        "text string, lang string"))
    assert {r.lang for r in learned.collect()} == {"en", "de"}
    docs = documents([*odd_texts, "The dog", "die Katze"]).selectExpr("struct(doc_id, part) AS document", "text")
    found = {r.document.doc_id: r.lang_pred for r in language_id.identify(docs, learned).collect()}
    for i, text in enumerate(odd_texts):
        assert (found[i] == "und") == (not any(c.isalpha() for c in text or ""))
    assert (found[len(odd_texts)], found[len(odd_texts) + 1]) == ("en", "de")
    assert {r.lang_pred for r in language_id.identify(docs, learned.limit(0)).collect()} == {"und"}


def test_languages_equal_brute_force(spark, documents):
    """Profiles and out-of-place distances worked out word by word."""
    size = 12

    def ranked(text):
        grams = Counter()
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            padded = f" {word} "
            grams.update(padded[i:i + n] for n in (1, 2) for i in range(len(padded) - n + 1) if padded[i:i + n] != " ")
        letters = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
        grams.update(letters[i:i + 3] for i in range(len(letters) - 2))

        def code(gram):
            return functools.reduce(lambda a, c: a << 21 | ord(c), gram, 0)

        return sorted(grams, key=lambda g: (-grams[g], code(g)))[:size]

    labelled = {"aa": "banana bandana band", "bb": "cocoon cocoa noon", "cc": "banana cocoon"}
    learned = language_id.learn_profiles(spark.createDataFrame([(t, k) for k, t in labelled.items()], "text string, lang string"), size)
    profiles = {lang: ranked(text) for lang, text in labelled.items()}
    texts = ["banana", "cocoa noon", "band coon", "zzz", "Noon, banana! 7", "x"]
    docs = documents(texts).selectExpr("struct(doc_id) AS document", "text")
    found = {r.document.doc_id: (r.lang_pred, round(r.score, 9)) for r in language_id.identify(docs, learned, size).collect()}
    for i, text in enumerate(texts):
        own = ranked(text)
        moved = {lang: sum(abs(known.index(g) - at) if g in known else size for at, g in enumerate(own)) for lang, known in profiles.items()}
        best = min(moved, key=lambda lang: (moved[lang], lang))  # equal distances, as of "zzz", go to the first name
        assert found[i] == (best, round(1 - moved[best] / (size * len(own)), 9))


def test_ngram_counts():
    grams, counts = language_id.count_grams("Ab1, ab")
    a, b, _ = ord("a"), ord("b"), language_id.BLANK
    expected = {a: 2, b: 2, _ << 21 | a: 2, a << 21 | b: 2, b << 21 | _: 2, (_ << 21 | a) << 21 | b: 2,
                (a << 21 | b) << 21 | _: 2, (b << 21 | _) << 21 | a: 1}
    assert dict(zip(grams.tolist(), counts.tolist(), strict=True)) == expected


def test_licence_names_equal_brute_force(spark, documents, odd_texts, lower):
    # Made up for the test: licence lines in running text.
    texts = [*odd_texts, "MIT License. mit\nlicense, Apache-License", "gnu gnu General Public License", "cc by by cc by",
             "Licensed under CC BY-NC 4.0.", "mit licenses mité license"]
    found = {r.doc_id: r for r in license_scan.scan(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places, labels = [], set()
        for label, phrase in license_scan.PHRASES:
            wanted = phrase.split()
            here = [at for at in range(len(words)) if words[at:at + len(wanted)] == wanted]
            places += here
            labels |= {label} if here else set()
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_optional_and_replaceable_wording():
    automaton = license_scan.Automaton([], [("x", "[very] free [as in <what:2>] software")])

    def accepts(text):
        return [at for at, _, _ in automaton.matches(license_scan.words_of(text.encode()))]

    assert accepts("Free software") == [0] and accepts("so free as in old beer software") == [1]
    assert accepts("very free software") == [0, 1]
    assert accepts("free as in very old beer software") == [] and accepts("free the software") == []


GNU_NOTICE = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version."""


def test_published_notices(spark, documents):
    notices = {
        GNU_NOTICE.format("General Public License", 3): "gpl,gpl-3.0",
        GNU_NOTICE.format("General Public License", 2): "gpl,gpl-2.0",
        GNU_NOTICE.format("Affero General Public License", 3): "agpl-3.0",
        GNU_NOTICE.format("Lesser General Public License", 3): "lgpl-3.0",
        GNU_NOTICE.format("Lesser General Public License", 2.1): "lgpl-2.1",
        GNU_NOTICE.format("Library General Public License", 2): "lgpl-2.0",
        "it under the terms of version 2 of the GNU General Public License as published by": "gpl,gpl-2.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "lgpl-3.0",
    }
    work = "This work is licensed under a Creative Commons {} International License."
    notices |= {work.format(name): label for name, label in {
        "Attribution 4.0": "cc-by-4.0", "Attribution-NonCommercial 4.0": "cc-by-nc-4.0",
        "Attribution-ShareAlike 4.0": "cc-by-sa-4.0", "Attribution-NoDerivatives 4.0": "cc-by-nd-4.0",
        "Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa-4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd-4.0"}.items()}
    found = {r.doc_id: (r.labels, r.score) for r in license_scan.scan(documents(list(notices))).collect()}
    assert found == {i: (labels, 1.0) for i, labels in enumerate(notices.values())}


def test_texts_of_licences_and_mentions(spark, documents):
    clauses = dict(reversed(license_scan.STATEMENTS))  # the full text stands before other statements of a label
    filled = {label: re.sub(r"<\w+:\d+>", "the software", clauses[label]).replace("[", "").replace("]", "")
              for label in ("mit-text", "bsd-2-clause", "bsd-3-clause", "isc", "unlicense")}
    texts = {text: label for label, text in filled.items()}
    texts |= {
        # Changed for the test: a condition added, and a beginning that goes on in another way.
        filled["mit-text"].replace("is provided as is", "shall be used for good not evil and is provided as is"): "",
        clauses["bsd-2-clause"].split(" [1]")[0] + " for non-commercial use only": "",
        "GNU General Public License, version 3, is incompatible with our code and we do not use it": "gpl",
        "SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0", "SPDX-License-Identifier: MIT": "mit", "GPL v2 or later": "gpl-2.0",
    }
    found = {r.doc_id: r.labels for r in license_scan.scan(documents(list(texts))).collect()}
    assert found == dict(enumerate(texts.values()))


def test_no_documents(spark, documents):
    assert license_scan.scan(documents(["x"]).limit(0)).count() == 0
    learned = language_id.learn_profiles(documents(["x"]).selectExpr("text", "'en' AS lang").limit(0))
    assert learned.count() == 0
