"""Licences of a small invented file tree."""

from lakeloom.llm.license_scan import NoticeIndex, scan_licenses


def test_own_and_inherited_licenses(spark):
    mit, apache = "Released under the MIT License.", "x\n# licensed under the Apache License, version 2.0\ny"
    rows = [
        ("LICENSE", mit),
        ("a/COPYING", apache),
        ("a/LICENSE.txt", mit),
        ("a/b/c/one.py", "print(1)"),
        ("a/b/two.py", "Licensed under CC BY-NC 4.0."),
        ("a/b/two.py", "Licensed under CC BY-NC 4.0."),
        ("ab/three.py", "The license of this text is a matter of debate among many."),
        ("four.py", ""),
        (None, None),
        ("a/b/LICENSE", "nothing here"),
    ]
    files = spark.createDataFrame([(*r, "z") for r in rows], "path string, text string, license string")
    got = [(r[0], r.license, r.inherited_from) for r in scan_licenses(files).collect()]
    assert sorted(got, key=str) == sorted(
        [
            ("LICENSE", "MIT", None),
            ("a/COPYING", "Apache-2.0", None),
            ("a/LICENSE.txt", "MIT", None),
            ("a/b/c/one.py", "Apache-2.0", "a"),
            ("a/b/two.py", "CC-BY-NC-4.0", None),
            ("a/b/two.py", "CC-BY-NC-4.0", None),
            ("ab/three.py", "MIT", ""),
            ("four.py", "MIT", ""),
            (None, None, None),
            ("a/b/LICENSE", "Apache-2.0", "a"),
        ],
        key=str,
    )
    assert scan_licenses(files.limit(0)).collect() == []


def test_headers_over_several_lines():
    best = NoticeIndex(1000, {}, 0.8).best
    gnu = """# This {} is free software{} you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version.
"""
    assert best("import os\n" + gnu.format("program", ":", "", ",", "3") + "x = 1")[0] == "GPL-3.0-or-later"
    assert best(gnu.format("program", ";", "", ";", "2"))[0] == "GPL-2.0-or-later"
    assert best(gnu.format("library", ";", "Lesser ", ";", "2.1"))[0] == "LGPL-2.1-or-later"
    assert best(gnu.format("program", ":", "Affero ", ",", "3"))[0] == "AGPL-3.0-or-later"
    assert best("  GNU GENERAL PUBLIC LICENSE\n    Version 2, June 1991\n\n Copyright (C) 1989")[0] == "GPL-2.0-only"
    assert best("Released under\nthe MIT License.")[0] == "MIT"
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
2. Redistributions in binary form must reproduce the above copyright notice.
"""
    assert best(bsd)[0] == "BSD-2-Clause"
    assert best(bsd + "3. Names may not be used to endorse or promote products.")[0] == "BSD-3-Clause"


def test_versions_variants_and_denials():
    best = NoticeIndex(1000, {}, 0.8).best
    assert best("This work is licensed under the GNU General Public License, version 2.")[0] == "GPL-2.0-only"
    assert best("Licensed under the GNU General Public License, version 2")[0] == "GPL-2.0-only"
    assert best("Licensed under CC BY-NC-SA 4.0.")[0] == "CC-BY-NC-SA-4.0"
    assert best("Licensed under CC BY-ND 4.0.")[0] == "CC-BY-ND-4.0"
    assert best("Licensed under CC BY 3.0.")[0] == "CC-BY-3.0"
    assert best("Licensed under CC BY 2.0.")[0] is None
    assert best("Not released under the MIT License.")[0] is None


def test_unknown_terms_stop_inheritance(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."),
        ("a/LICENSE", "Copyright Example Ltd. Ask us before any use."),
        ("a/b/one.py", "print(1)"),
        ("c/two.py", "print(2)"),
    ]
    got = {r.path: (r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got["a/b/one.py"] == (None, "a") and got["c/two.py"] == ("MIT", "")
