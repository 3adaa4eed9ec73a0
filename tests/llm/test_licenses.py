from trailkit.llm import licenses


def test_own_notices_and_nearest_folder(spark):
    """Made-up repository files with real licence wordings."""
    rows = [("a/LICENSE", "MIT License\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and more"),
            ("a/b/LICENSE.txt", "  Licensed under the Apache License, Version 2.0.  "),
            ("a/x.py", "import os"), ("a/b/c/y.py", None), ("a/b/z.py", "code\nThis work is licensed under the GNU General Public License, version 3.\nmore"),
            ("ab/w.py", "no permission to speak of in this long line of plain prose"), ("top.py", ""), (None, "Licensed under CC BY-NC 4.0."), (None, None), ("a/x.py", "import os")]
    files = spark.createDataFrame(rows, "path string, text string")
    found = licenses.scan_licenses(files, licenses.notices(spark)).collect()
    assert len(found) == len(rows)
    assert {(r.path, r.license, r.source) for r in found} == {
        ("a/LICENSE", "MIT", "notice"), ("a/b/LICENSE.txt", "Apache-2.0", "notice"), ("a/x.py", "MIT", "folder"), ("a/b/c/y.py", "Apache-2.0", "folder"),
        ("a/b/z.py", "GPL-3.0", "notice"), ("ab/w.py", None, None), ("top.py", None, None), (None, "CC-BY-NC-4.0", "notice")}


def test_every_wording_finds_itself_and_empty_table(spark):
    rows = [(f"{i}/{name}", f"x\n{text}.") for i, (name, text) in enumerate(licenses.NOTICES)]
    files = spark.createDataFrame(rows, "path string, text string")
    found = licenses.scan_licenses(files, licenses.notices(spark)).collect()
    assert all(r.path.split("/")[1] == r.license for r in found)
    assert licenses.scan_licenses(files.limit(0), licenses.notices(spark)).count() == 0


def test_headers_whole_licences_and_notices_in_long_lines(spark):
    """Made-up files around real licence wordings."""
    header = licenses.GNU_HEADER.format("This program", "General Public", "{}").replace(" it under", "\n# it under").replace(" published by", "\n# published by")
    texts = {r.license: r.notice for r in licenses.license_texts(spark).collect()}
    prose = "we wrote this small tool for our own use and it is now {} so that others can build on it too"
    rows = [("GPL-3.0", "a.py", "# Copyright\n# " + header.format(3) + "\n\nimport os"), ("GPL-2.0", "b.py", "# " + header.format(2)),
            ("MIT", "c.md", prose.format("released under the MIT License")), ("CC-BY-SA-4.0", "d.md", "Licensed under CC BY-SA 4.0"),
            (None, "e.md", prose.format("released under the terms that our office gives on request, not a license"))]
    rows += [(name, f"{name}/LICENSE", text.split("END OF TERMS AND CONDITIONS")[0]) for name, text in texts.items()]
    files = spark.createDataFrame([(path, text) for _, path, text in rows], "path string, text string")
    found = {r.path: r.license for r in licenses.scan_licenses(files, licenses.notices(spark)).collect()}
    assert found == {path: name for name, path, _ in rows}
