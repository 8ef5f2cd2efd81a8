"""Page texts, conversations, archive revisits and licences, on rows made up for the tests."""

import itertools
import random
from datetime import datetime

from tabloom.llm import chat_repair, html_text, licence_scan, revisits
from tabloom.llm.html_pages import made_page


def test_main_text_of_unseen_layouts():
    model = html_text.trained_trees()
    pages = [html_text.Page(made_page(seed)) for seed in range(50_000, 50_200)]
    right = [p.text(p.kept(model.log_odds(p.features()))) == p.text(p.marked) for p in pages]
    assert sum(right) > 180


def test_page_text_format(spark):
    article = "<article><h1>A  title &amp; more</h1><p>First <b>bold</b>\n words, long enough to read.<p>Second &eacute;.</article>"
    page = f"<nav><ul><li><a href='/'>Home</a></li></ul></nav><script>var x='<p>no</p>'</script>{article}<footer>&copy; someone</footer>"
    rows = [(1, page, "t"), (2, None, "t"), (3, "", "t"), (3, "<p", "t")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert got.columns == ["page_id", "text", "text_"]
    found = [r["text_"] for r in got.orderBy("page_id").collect()]
    assert found[0] == "A title & more\nFirst bold words, long enough to read.\nSecond é."
    assert found[1] == found[2] == ""


def test_head_without_end_tag_and_formulas():
    text = "Long enough to be read as the text of the page, with a formula: "
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    head = "<html><head><title>A <b>title</title><noscript><img src='/x'>no</noscript><meta charset='utf-8'><style>p{}</style>"
    for between in ("</head><body>", "<body>", ""):
        page = f"{head}{between}<article><h1>Heading</h1><p>{text}{formula}.</p><p>{text}</p></article>"
        assert html_text.main_text([page], html_text.trained_trees()) == [f"Heading\n{text}x=2.\n{text.strip()}"]
    assert "".join(t for _, _, t, _ in html_text.Page("<head><title>x</title>Words<p>more").texts) == "Wordsmore"


def cheapest(roles):
    """The least cost of any choice of new roles and merges."""
    best = chat_repair.NEVER
    for choice in itertools.product(itertools.product(chat_repair.ROLES, (False, True)), repeat=len(roles)):
        state, cost = chat_repair.START, 0
        for role, (new_role, merged) in zip(roles, choice):
            inserted = () if merged else chat_repair._inserted(state, new_role)
            if inserted is None or merged and state != new_role:
                break
            cost += chat_repair.RELABEL_COST * (role != new_role) + chat_repair.INSERT_COST * len(inserted)
            cost += chat_repair.MERGE_COST * merged
            state = new_role
        else:
            best = min(best, cost)
    return best


def test_role_repair_costs_least_in_one_stretch_or_many(spark, monkeypatch):
    draw, rows, least = random.Random(3), [], {}
    for conversation in range(80):
        roles = [draw.choice([*chat_repair.ROLES, "user", None, "tool"]) for _ in range(draw.randint(1, 4))]
        least[conversation] = cheapest(roles)
        rows += [(conversation, i, role, f"t{i}", "x") for i, role in enumerate(roles)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, action string")
    for stretch in (4096, 2):
        monkeypatch.setattr(chat_repair, "STRETCH", stretch)
        got = chat_repair.repair_roles(turns).toPandas()
        assert len(got) == len(rows)
        cost = 3 * (got["repaired_role"] != got["role"]) + (got["action_"] == "merged") + 2 * got["inserted"].map(len)
        assert cost.groupby(got["conv_id"]).sum().to_dict() == least


def test_rendered_conversation_and_odd_rows(spark):
    rows = [(1, 0, "assistant", "hi"), (1, 1, "user", "you"), (1, 1, "user", "you"), (1, None, "user", None), (None, 0, "user", "q")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat_repair.repair_roles(turns).orderBy("conv_id", "position").toPandas()
    assert "".join(got["rendered"][1:]) == (
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user\nyou\n\n<|im_end|>\n"
    )
    assert chat_repair.repair_roles(turns.limit(0)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    draw, rows = random.Random(6), []
    for i in range(400):
        at = datetime(2024, 1, 1 + draw.randint(0, 3), draw.randint(0, 23), 5 * draw.randint(0, 11))
        full = draw.random() < 0.4
        url = draw.choice(["http://www.Site.org/a/", "https://site.org/a?utm_source=x#f", "site.org:443/a?b=1&a=2", None])
        headers = {"ETag": draw.choice(['"1"', 'W/"1"', '"2"']), "Content-Length": "5" if full else "0", "Age": str(i)}
        rows.append((i, url, None if i % 50 == 0 else at, "response" if full else "revisit", 200 if full else 304, headers, None, "x"))
    schema = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, digest string, page string"
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    page = lambda url: url and ("?" in url and "a=2" in url)
    for i, url, at, kind, _, headers, *_ in rows:
        if kind == "response":
            continue
        earlier = [r for r in rows if r[3] == "response" and url and r[1] and at and r[2] and page(r[1]) == page(url) and r[2] < at]
        match = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        assert got[i].refers_to == (match and match[0])
        if match is None:
            assert got[i].outcome == "missing"
            continue
        same = match[5]["ETag"].removeprefix("W/") == headers["ETag"].removeprefix("W/")
        assert got[i].outcome == ("resolved" if same else "changed")
        assert got[i]["headers"]["content-length"] == ("5" if same else "0")
        assert got[i]["headers"]["age"] == str(i)
    assert len(got) == sum(r[3] == "revisit" for r in rows)


def test_licences_are_found_and_inherited(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."),
        ("src/a.py", "x = 1"),
        ("src/lib/COPYING", "Some words.\nLicensed under the Apache License, Version 2.0.\n"),
        ("src/lib/deep/b.c", "int x;"),
        ("src/lib/deep/c.c", "/* This work is licensed under the GNU General Public License, version 3. */"),
        ("src/library.c", "a licence is needed to drive a car in most countries of the world"),
        (None, None),
    ]
    files = spark.createDataFrame([(*r, "x") for r in rows], "path string, text string, licence string")
    got = {r.path: (r["licence_"], r.origin, r.licensed_by) for r in licence_scan.scan_licences(files).collect()}
    assert got == {
        "LICENSE": ("MIT", "own", None),
        "src/a.py": ("MIT", "inherited", ""),
        "src/lib/COPYING": ("Apache-2.0", "own", None),
        "src/lib/deep/b.c": ("Apache-2.0", "inherited", "src/lib"),
        "src/lib/deep/c.c": ("GPL-3.0", "own", None),
        "src/library.c": ("MIT", "inherited", ""),
        None: ("MIT", "inherited", ""),
    }
    assert licence_scan.scan_licences(files.limit(0)).count() == 0


def gnu_header(kind, version, mark, old=False):
    """The notice that the GNU licences ask to put at the start of each file, as a comment."""
    end = "write to the Free Software\nFoundation, Inc., 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA" if old else "see\n<https://www.gnu.org/licenses/>."
    lines = f"""Copyright (C) 2003 Some Body

This program is free software{";" if old else ":"} you can redistribute it and/or modify
it under the terms of the GNU {kind}General Public License as published by
the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {kind}General Public License for more details.

You should have received a copy of the GNU {kind}General Public License
along with this program; if not, {end}"""
    return "\n".join(mark + line for line in lines.split("\n")) + "\n\nint x = 3;\n"


def test_each_standard_notice_has_its_own_identifier(spark):
    gnu = {
        "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library ", "2"), "LGPL-2.1": ("Lesser ", "2.1"),
        "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3"),
    }
    rows = [(f"{name}/{mark}{old}", gnu_header(*g, mark, old)) for name, g in gnu.items() for mark in ("", " * ") for old in (False, True)]
    opening = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
    two = """
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    third = """
3. Neither the name of Some Company nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    end = '\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"\n'
    rows += [("BSD-2-Clause/a", opening + two + end), ("BSD-3-Clause/a", opening + two + third + end)]
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
    rows.append(("ISC/a", isc + "copyright notice and this permission notice appear in all copies.\n\nint x;"))
    got = licence_scan.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.licence for r in got} == {path: path.split("/")[0] for path, _ in rows}


def test_odd_markup_is_read():
    page = html_text.Page("<![foo[x]]><p>super<wbr>cali<img src=x>fragil<br>istic</p><![CDATA[y]]>" + "<center>" * 8000 + "deep")
    blocks = {}
    for _, block, text, _ in page.texts:
        blocks[block] = blocks.get(block, "") + text
    assert [" ".join(t.split()) for t in blocks.values() if t.strip()] == ["supercalifragil istic", "deep"]


def test_reserved_rights_grant_nothing(spark):
    # A licence in the usual order, with a long list of conditions made up for the test.
    header = "Copyright (c) 2020, Somebody\nAll rights reserved.\n\n"
    conditions = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED BY THE AUTHORS \"AS IS\"."
    )
    rows = [("a/LICENSE", header + conditions), ("a/x.py", "All rights reserved."), ("a/b/LICENSE", "licence of a kind unknown"), ("a/y.py", None)]
    got = {r.path: (r.licence, r.licensed_by) for r in licence_scan.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("BSD-2-Clause", None), "a/x.py": ("Proprietary", None), "a/b/LICENSE": (None, None), "a/y.py": ("BSD-2-Clause", "a")}
