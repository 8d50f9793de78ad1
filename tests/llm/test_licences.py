import random

import pytest

from quarry.llm.licences import Scanner, corpus_paragraphs, document_licences, find_licences, train_classifier

# Notices that are not among the templates, and sentences that state no licence.
NOTICES = {
    "This repository is released under the MIT License": "MIT",
    "Copyright 2020 Example Ltd. Licensed under the Apache License, Version 2.0 (the \"License\")": "Apache",
    "The code is distributed under the GNU General Public License version 3.": "GPL",
    "All photos: licensed under CC BY-NC 4.0, please ask first": "CC-BY-NC",
    "Texts are available under CC BY-SA 4.0": "CC-BY-SA",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:": "BSD",
}
PLAIN = ["The license to fish was released under protest.", "He works for the general public.", "Version 2.0 is out.",
         "The university is licensed.", "Apache helicopters flew over the work."]


@pytest.fixture(scope="module")
def model():
    rnd = random.Random(1)
    common = "the of and to a in is that it was for on are with as under this work file terms version".split()
    other = [[rnd.choice(common + [f"w{rnd.randrange(500)}"] * 20) for _ in range(rnd.randint(1, 60))] for _ in range(1500)]
    return train_classifier(other)


def test_held_out_notices_and_plain_sentences(model):
    scanner = Scanner(model)
    for text, family in NOTICES.items():
        assert [n[1] for n in scanner.notices(text)] == [family], text
    for text in PLAIN:
        assert scanner.notices(text) == [], text


# The usual line breaks of three notices without a title.
WRAPPED = {
    "GPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
}


def test_notices_wrapped_over_lines(model):
    scanner = Scanner(model)
    for family, text in WRAPPED.items():
        for before in ("", "other words\n\n" * 60):
            assert [n[:2] for n in scanner.notices(before + text)] == [(before.count("\n"), family)], text


def test_names_of_one_word(model):
    scanner = Scanner(model)
    for text, family in {"GPLv3": "GPL", "License: GPLv3": "GPL", "License: AGPLv3": "AGPL", "LGPLv3": "LGPL"}.items():
        assert [n[1] for n in scanner.notices(text)] == [family], text


def test_identifiers_unknown_licences_and_denials(model):
    scanner = Scanner(model)
    for text, families in {
        "SPDX-License-Identifier: MIT": ["MIT"], "// SPDX-License-Identifier: GPL-3.0-or-later": ["GPL"], "Apache-2.0": ["Apache"],
        "SPDX-License-Identifier: BSD-3-Clause": ["BSD"], "License: MIT": ["MIT"],
        "Licensed under the Eclipse Public License 2.0": ["unknown"],
        "The data is released under the Open Database License": ["unknown"],
        "This code is not licensed under the MIT License": [], "It is no longer available under the GNU GPL": [],
        "It is not covered by warranty. Licensed under the MIT License": ["MIT"],
        "Wir fahren mit dem Rad, mit Freunden und mit Proviant": [], "The server runs version 2.0 of its software": [],
    }.items():
        assert [n[1] for n in scanner.notices(text)] == families, text


def test_each_family_has_its_own_probability(model):
    found = Scanner(model).notices("Licensed under the MIT License or the Apache License, Version 2.0")
    assert [n[1] for n in found] == ["Apache", "MIT"] and all(n[2] > 0.5 for n in found)


def test_every_family_of_a_line(model):
    scanner = Scanner(model)
    both = "Licensed under the MIT License or the Apache License, Version 2.0"
    far = "Released under the MIT License. " + "other words " * 200 + "Released under the GNU GPL. " + "more words " * 30
    families = lambda text: [n[:2] for n in scanner.notices(text)]
    assert families(both) == [(0, "Apache"), (0, "MIT")]
    assert families(far + "Texts are available under CC BY-SA 4.0") == [(0, "CC-BY-SA"), (0, "GPL"), (0, "MIT")]
    assert families("Distributed under the terms of the GNU Lesser General Public License, version 2.1") == [(0, "LGPL")]


def test_rows_for_every_paragraph(spark, model):
    notice = "Released under the MIT License."
    inside = " ".join(["other words here"] * 200 + [notice] + ["more of them"] * 200)
    rows = [(1, f"a\n{notice}\n\n{notice}"), (2, None), (3, ""), (4, inside), (4, inside), (None, notice)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id LONG, text STRING, family STRING")
    out = find_licences(df, model)
    assert out.columns == ["doc_id", "paragraph", "family", "probability", "similarity"]
    assert sorted(str((r.doc_id, r.paragraph, r.family)) for r in out.collect()) == sorted(
        map(str, [(1, 1, "MIT"), (1, 3, "MIT"), (4, 0, "MIT"), (4, 0, "MIT"), (None, 0, "MIT")]))
    assert find_licences(df.limit(0), model).count() == 0 and corpus_paragraphs(df.limit(0)) == []


def test_query_finds_each_stated_licence(spark, odd):
    lines = [line for r in spark.read.parquet(f"{odd}/documents.parquet").collect() for line in (r.text or "").split("\n")]
    stated = sum(line.startswith(("Licensed under ", "Released under ", "This work is licensed ")) for line in lines)
    assert document_licences(spark, odd).count() == stated > 10
