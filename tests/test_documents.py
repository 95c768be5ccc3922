"""Loading the raw formats: JSON search answers and the gazetteer's CSV file."""

from datetime import datetime

from jobsift.sources.documents import load_response_documents, read_gazetteer_csv


def test_gazetteer_fields_come_back_as_they_stand(spark, tmp_path):
    # Towns made up for the test.
    lines = ['"Ash, ""Old"" Town"," Testland ","North\\",1', "Birch,Testland,,2", '"Two\r\nLines",Testland,"",3', 'name,country,"x ",4']
    (tmp_path / "towns.csv").write_bytes("\n".join(lines).encode())
    rows = read_gazetteer_csv(spark, str(tmp_path / "towns.csv")).orderBy("geonameid").collect()
    assert [tuple(row) for row in rows] == [
        (1, 'Ash, "Old" Town', " Testland ", "North\\"),
        (2, "Birch", "Testland", ""),
        (3, "Two\r\nLines", "Testland", ""),
        (4, "name", "country", "x "),
    ]


def test_broken_documents_are_set_aside_and_repeated_pages_merged(spark, tmp_path):
    # Answers made up for the test.
    page = (
        '{"run_id": 9007199254740993, "request_ord": 0, "search_title": " ml ", "result_start": 0, "error": null,'
        ' "landed_at": "2026-09-01T08:30:00.123456Z", "results": [{"jobkey": "b", "latitude": 0.1}, {"jobkey": "a", "snippet": "x\\ny"}]}'
    )
    empty = '{"run_id": 1, "request_ord": 0, "result_start": 0, "results": []}'
    (tmp_path / "answers.json").write_text("\n".join([page, page, empty, "", page[:150]]))
    loaded = load_response_documents(spark, str(tmp_path / "answers.json"), str(tmp_path / "unreadable"))
    first, second = loaded.orderBy("run_id").collect()
    assert first.results == [] and first.landed_at is None
    assert (second.run_id, second.search_title) == (9007199254740993, " ml ")
    assert [hit.jobkey for hit in second.results] == ["b", "a"]
    assert second.results[0].latitude == 0.1 and second.results[1].snippet == "x\ny"
    instant = loaded.where("run_id > 1").selectExpr("unix_micros(landed_at)").first()[0]
    assert instant == int(datetime.fromisoformat("2026-09-01T08:30:00+00:00").timestamp()) * 1_000_000 + 123_456
    assert [row.document for row in spark.read.parquet(str(tmp_path / "unreadable")).collect()] == [page[:150]]
