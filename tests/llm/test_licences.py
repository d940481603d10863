import random
import re

import pytest

from arrears.llm.licences import GNU, GNU_NOTICE, find_licences


@pytest.fixture(scope="module")
def licences(spark):
    def find(*texts, **settings):
        rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), **settings).collect()
        return [{r.licence for r in rows if r.doc_id == i} for i in range(len(texts))]

    return find


def test_notices_inside_longer_lines(licences):
    assert licences(
        "Copyright (c) 2020 Example Ltd. All rights reserved.",
        "Copyright 2020 Example Ltd, all rights reserved, worldwide and for ever",
        "Licensed under CC BY 4.0.",
        "The parser, which is released under the MIT License since 2019, reads every file twice.",
        "Nobody has the right to park here. A driving licence is required.",
    ) == [{"all-rights-reserved"}, {"all-rights-reserved"}, {"CC-BY-4.0"}, {"MIT"}, set()]


def test_members_of_a_family_are_told_apart(licences):
    works = ["library" if name.startswith("LGPL") else "program" for name, _, _ in GNU]
    notices = [GNU_NOTICE.format(work, title, version) for work, (_, title, version) in zip(works, GNU)]
    assert licences(*notices) == [{name} for name, _, _ in GNU]
    assert licences("Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 3.0.") == [{"CC-BY-NC-4.0"}, {"CC-BY-SA-3.0"}]


def test_notices_that_people_write(licences):
    texts = {
        "# SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "MIT License\n\nCopyright (c) 2021 Example": "MIT", "Licensed under GPLv3": "GPL-3.0",
        "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTerms": "Apache-2.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nPreamble": "GPL-3.0",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": "BSL-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": "EPL-2.0",
        "Distributed under the MIT license": "MIT"}
    assert licences(*texts) == [{name} for name in texts.values()]


def test_a_title_is_no_notice_within_a_sentence(licences):
    assert licences("Nobody knows which MIT license office they meant.") == [set()]


def test_a_very_long_line(licences):
    filler = "the driver showed a license to the officer " * 60_000
    assert licences(filler + "it is licensed under the MIT license " + filler) == [{"MIT"}]


def plain_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def plain_dice(text, template):
    """Best Dice coefficient of the template's bigrams with those of any stretch of its length, or of the whole text."""
    words, known = plain_words(text), plain_words(template)
    known = {*zip(known, known[1:])}
    stretches = [words] + [words[i:i + len(known) + 1] for i in range(len(words))]
    pairs = [{*zip(w, w[1:])} for w in stretches]
    return max(2 * len(p & known) / max(1, len(w) - 1 + len(known)) for p, w in zip(pairs, stretches))


def test_matches_equal_a_plain_comparison(licences):
    rng = random.Random(3)
    names = {"MIT": "Released under the terms of the open harbour license, which everybody may use",
             "ISC": "This chart may be copied by sailors and their pilots without asking the port office"}
    texts = []
    for _ in range(120):
        words = rng.choice([*names.values()]).split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(["boat", "sea", "the"])
        texts.append(" ".join(rng.choices(["boat", "sea", "port", "pilots"], k=rng.randint(0, 9)) + words + ["sea"] * rng.randint(0, 3)))
    found = licences(*texts, templates=[*names.items()], titles=[])
    assert found == [{n for n, template in names.items() if plain_dice(text, template) >= 0.8} for text in texts]
    assert 20 < sum(map(bool, found)) < 110
