"""Control-point files and orthophoto extents, including broken ones."""

from trailkit.sources.calib import read_control_points, read_extents


def _lines(spark, rows):
    return spark.createDataFrame(rows, "camera_id bigint, side string, line_no int, line string")


def test_control_points_pairing_and_quarantine(spark):
    rows = [
        # camera 1: comment, CRLF, blank lines, scientific notation — accepted
        (1, "pixel", 1, "# pixel marks\r"), (1, "pixel", 2, "1.0e+02,2.5e+01\r"), (1, "pixel", 3, "  \r"),
        (1, "pixel", 4, "300,40"), (1, "world", 1, "5.0e5,6.3e6"), (1, "world", 2, ""), (1, "world", 3, "5.0e5,6.30001e6"),
        # camera 2: semicolon — rejected
        (2, "pixel", 1, "1;2"), (2, "world", 1, "1,2"),
        # camera 3: one extra pixel line — rejected
        (3, "pixel", 1, "1,2"), (3, "pixel", 2, "3,4"), (3, "world", 1, "1,2"),
        # camera 4: truncated number — rejected
        (4, "pixel", 1, "1.5e,2"), (4, "world", 1, "1,2"),
        # camera 5: three pairs — still returned
        (5, "pixel", 1, "1,2"), (5, "pixel", 2, "3,4"), (5, "pixel", 3, ".5,-6"),
        (5, "world", 1, "1,2"), (5, "world", 2, "3,4"), (5, "world", 3, "5,+6."),
    ]
    pairs, rejected = read_control_points(_lines(spark, rows))
    got = sorted(tuple(r) for r in pairs.collect())
    assert got[:2] == [(1, 1, 100.0, 25.0, 5e5, 6.3e6), (1, 2, 300.0, 40.0, 5e5, 6.30001e6)]
    assert [g[:2] for g in got[2:]] == [(5, 1), (5, 2), (5, 3)] and got[4][2:] == (0.5, -6.0, 5.0, 6.0)
    assert {(r.camera_id, r.reason) for r in rejected.collect()} == {
        (2, "unparsable_line"), (3, "unequal_line_counts"), (4, "unparsable_line")}


def test_extents_layouts_and_rejects(spark):
    rows = [
        (1, '{\r\n  "xmin": 1.5,\r\n  "ymin": 2,\r\n  "xmax": 3,\r\n  "ymax": 4\r\n}\r\n'),
        (2, '{"ymax": 4, "xmax": 3, "ymin": 2, "xmin": 1, "extra": "x"}'),
        (3, None),
        (4, '{"xmin": 1, "ymin": 2, "xmax": 3, "ymax": 4'),
        (5, '{"xmin": 1, "ymin": 2, "xmax": 3}'),
        (6, '{"xmin": 3, "ymin": 2, "xmax": 1, "ymax": 4}'),
        (7, '{"xmin": "1", "ymin": 2, "xmax": 3, "ymax": 4}'),
    ]
    cams = spark.createDataFrame([(c, j, 10, 20) for c, j in rows],
                                 "camera_id bigint, extent_json string, ortho_width int, ortho_height int")
    ext, rej = read_extents(cams)
    assert sorted(tuple(r) for r in ext.collect()) == [(1, 1.5, 2.0, 3.0, 4.0, 10, 20), (2, 1.0, 2.0, 3.0, 4.0, 10, 20)]
    assert {(r.camera_id, r.reason) for r in rej.collect()} == {
        (3, "missing"), (4, "unparsable_or_incomplete"), (5, "unparsable_or_incomplete"), (6, "inverted"),
        (7, "unparsable_or_incomplete")}


def test_calibration_files_in_camera_folders(spark, tmp_path):
    # Invented control points for two cameras, written as the original file layout.
    (tmp_path / "7").mkdir()
    (tmp_path / "8").mkdir()
    (tmp_path / "7" / "pix.csv").write_text("1.0e+02,2.0e+02\n3.0e+02,4.0e+02\n")
    (tmp_path / "7" / "utm.csv").write_text("5.0e+05,6.3e+06\n5.1e+05,6.31e+06\n")
    (tmp_path / "8" / "pix.csv").write_text("1,2\n3,4\n5,6\n")
    (tmp_path / "8" / "utm.csv").write_text("1,2\n")
    (tmp_path / "7" / "orto_extents.json").write_text('{\n  "xmin": 1.0,\n  "ymin": 2.0,\n  "xmax": 3.0,\n  "ymax": 4.0\n}\n')
    from trailkit.sources.calib import read_calib_files, read_extent_files

    lines = read_calib_files(spark, f"{tmp_path}/*/pix.csv", f"{tmp_path}/*/utm.csv")
    pairs, rejected = read_control_points(lines)
    assert sorted(tuple(r) for r in pairs.collect()) == [
        (7, 1, 100.0, 200.0, 5e5, 6.3e6), (7, 2, 300.0, 400.0, 5.1e5, 6.31e6)]
    assert [(r.camera_id, r.reason) for r in rejected.collect()] == [(8, "unequal_line_counts")]
    ext, _ = read_extents(read_extent_files(spark, f"{tmp_path}/*/orto_extents.json"))
    assert [(r.camera_id, r.xmin, r.ymax) for r in ext.collect()] == [(7, 1.0, 4.0)]
