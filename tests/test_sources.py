"""Readers of delivered files, zip archives, GeoJSON and the table consolidation."""

from __future__ import annotations

import gzip
import json
import os
import uuid
import zipfile

import pytest

from raintrace.plans import landing
from raintrace.sources.delivered import read_delivered_files, read_gazetteer_file, read_weather_files
from raintrace.sources.geojson import read_feature_collections, write_feature_collection
from raintrace.sources.zipped import read_zipped_csv

# Sample lines below are made up for the tests.
HEADER_A = "date_debut_prelevement;date_fin_prelevement;resultat;incertitude_absolue;unite;commune;espece;nature;radion;milieu_de_collecte"
HEADER_B = "commune;resultat;date_debut_prelevement;radion;unite;milieu_de_collecte;nature;espece;incertitude_absolue;date_fin_prelevement"


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_delivered_files_matched_by_header_name(spark, scratch):
    a = os.path.join(scratch, "rad_water_2020-01-01_to_2021-01-01_b000000.csv")
    b = os.path.join(scratch, "rad_soil_2020-01-01_to_2025-01-01_b000000.csv")
    _write(a, [HEADER_A,
               "2020-01-02;;0.5;;becquerel par litre;Lyon;;Eau;Tritium;Eau",
               'x;"";<0.5; 0.1 ;becquerel par litre;" Lyon ";;;Cs137;Eau',
               "2020-01-02;;0.5;;becquerel par litre;Lyon;;Eau;Tritium;Eau"])
    _write(b, [HEADER_B, "Paris;12;2021-03-04;K40;becquerel par kg sec;Sol;Sol;;1.2;2021-03-10"])
    rows = read_delivered_files(spark, scratch).collect()
    got = {(r["source_file"], r["line_no"]): r for r in rows}
    assert len(rows) == 4
    first = got[("rad_water_2020-01-01_to_2021-01-01_b000000.csv", 1)]
    assert (first["commune"], first["resultat"], first["date_fin_prelevement"]) == ("Lyon", "0.5", None)
    odd = got[("rad_water_2020-01-01_to_2021-01-01_b000000.csv", 2)]
    assert (odd["date_fin_prelevement"], odd["incertitude_absolue"], odd["commune"]) == ("", " 0.1 ", " Lyon ")
    soil = got[("rad_soil_2020-01-01_to_2025-01-01_b000000.csv", 1)]
    assert (soil["commune"], soil["resultat"], soil["date_debut_prelevement"], soil["date_fin_prelevement"]) == (
        "Paris", "12", "2021-03-04", "2021-03-10")
    assert got[("rad_water_2020-01-01_to_2021-01-01_b000000.csv", 3)]["radion"] == "Tritium"


def test_delivered_files_keep_every_column(spark, scratch):
    titles = ["Date de début de prélèvement", "Unité", "Commune", "Radion", *[f"autre {i}" for i in range(15)], "Résultat"]
    _write(os.path.join(scratch, "rad_water_a.csv"), [";".join(titles), ";".join(["2020-01-02", "Bq", "Lyon", "K40", *["x"] * 15, "0.7"])])
    row = read_delivered_files(spark, scratch).first()
    assert (row["date_debut_prelevement"], row["resultat"], row["espece"]) == ("2020-01-02", "0.7", None)


def test_delivered_file_without_a_required_column_fails(spark, scratch):
    _write(os.path.join(scratch, "rad_water_a.csv"), ["Commune;Unité;Radion;Date de début de prélèvement", "Lyon;Bq;K40;2020-01-02"])
    with pytest.raises(Exception, match="column resultat is missing in rad_water_a.csv"):
        read_delivered_files(spark, scratch).collect()


def test_landing_partitions_and_periods(spark, scratch):
    a = os.path.join(scratch, "in", "rad_water_2020-01-01_to_2021-01-01_b000000.csv")
    os.makedirs(os.path.dirname(a))
    _write(a, [HEADER_A, "2020-01-02;;0.5;;becquerel par litre;Lyon;;Eau;Tritium;Eau"])
    landed = landing.land_delivered_files(spark, os.path.dirname(a), os.path.join(scratch, "out")).collect()
    assert len(landed) == 1
    r = landed[0]
    assert (r["medium"], str(r["period_start"]), str(r["period_end"])) == ("water", "2020-01-01", "2021-01-01")
    assert os.path.isdir(os.path.join(scratch, "out", "samples", "medium=water"))


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, body in members:
            zf.writestr(name, body)


def test_zip_archives_with_one_csv(spark, scratch):
    body = HEADER_B + "\nParis;12;2021-03-04;K40;becquerel par kg sec;Sol;Sol;;1.2;\n"
    _zip(os.path.join(scratch, "one.zip"), [("slice.csv", body), ("readme.txt", "notes")])
    rows = read_zipped_csv(spark, scratch).collect()
    assert len(rows) == 1 and rows[0]["commune"] == "Paris" and rows[0]["date_fin_prelevement"] is None


@pytest.mark.parametrize("members,message", [
    ([("readme.txt", "x")], "no CSV"),
    ([("a.csv", HEADER_A + "\n"), ("b.csv", HEADER_A + "\n")], "2 CSV files"),
])
def test_zip_archives_must_hold_exactly_one_csv(spark, scratch, members, message):
    _zip(os.path.join(scratch, "bad.zip"), members)
    with pytest.raises(Exception, match=message):
        read_zipped_csv(spark, scratch).collect()


def test_multipolygons_without_ids_survive_a_round_trip(spark, scratch):
    ring = [[1.0, 2.0], [3.0, 2.0], [3.0, 4.0], [1.0, 2.0]]
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"code": "2A004", "nom": None}, "geometry": {"type": "MultiPolygon", "coordinates": [[ring, ring], [ring]]}},
        {"type": "Feature", "properties": {"code": "C2", "nom": "B"}, "geometry": {"type": "Polygon", "coordinates": [ring]}}]}
    with open(os.path.join(scratch, "communes.geojson"), "w") as fh:
        json.dump(doc, fh)
    read = read_feature_collections(spark, os.path.join(scratch, "communes.geojson"))
    write_feature_collection(read, os.path.join(scratch, "out"))
    for features in (read, read_feature_collections(spark, os.path.join(scratch, "out"))):
        got = {r["feature_id"]: r["geometry"]["coordinates"] for r in features.collect()}
        assert got == {"2A004": [[ring, ring], [ring]], "C2": [[ring]]}


def test_gazetteer_and_gzipped_weather_files(spark, scratch):
    with gzip.open(os.path.join(scratch, "days.csv.gz"), "wt") as fh:
        fh.write("LAMBX;LAMBY;DATE;PRENEI;PRELIQ;AUTRE\n6000;22000;20200102;;1.5;x\n")
    assert read_weather_files(spark, os.path.join(scratch, "days.csv.gz")).collect() == [(6000, 22000, "20200102", None, 1.5, None, None)]
    _write(os.path.join(scratch, "communes.csv"), [
        "population,code_commune,nom_standard_majuscule,latitude_centre,longitude_centre,latitude_mairie,longitude_mairie", '12,01001,"A, B",45.5,,4.5,x'])
    row = read_gazetteer_file(spark, os.path.join(scratch, "communes.csv")).first()
    assert tuple(row) == ("01001", None, "A, B", 12, 45.5, None, 4.5, None)


def test_consolidation_excludes_its_own_output(spark, scratch):
    db = "t_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    spark.createDataFrame([(1, "a")], "line_no long, commune string").write.option(
        "path", f"{scratch}/db/radiation_water_2020").saveAsTable(f"{db}.radiation_water_2020")
    spark.createDataFrame([(2, "b", "x")], "line_no long, commune string, extra string").write.option(
        "path", f"{scratch}/db/radiation_soil_2020").saveAsTable(f"{db}.radiation_soil_2020")
    first = sorted(tuple(r) for r in landing.consolidate_tables(spark, db, "radiation_", "radiation_all").collect())
    second = sorted(tuple(r) for r in landing.consolidate_tables(spark, db, "radiation_", "radiation_all").collect())
    assert first == second and len(first) == 2
    media = {r["medium"] for r in spark.table(f"{db}.radiation_all").collect()}
    assert media == {"water", "soil"}
    assert landing.consolidate_tables(spark, db, "nothing_", "nothing_all").count() == 0


def test_weather_files_with_columns_in_different_orders(spark, tmp_path):
    import gzip

    (tmp_path / "a.csv").write_text("LAMBX;LAMBY;DATE;PRENEI;PRELIQ;T_Q;FF_Q\n600;24010;20200101;0.0;1.5;3;4\n")
    with gzip.open(tmp_path / "b.csv.gz", "wt") as f:
        f.write("\ufeffdate;preliq;prenei;lamby;lambx;more\n20200102;2.5;0.5;24011;601;x\n20200103;bad;;24012;602;y\n")
    rows = read_weather_files(spark, str(tmp_path)).orderBy("date").collect()
    assert [tuple(r) for r in rows] == [(600, 24010, "20200101", 0.0, 1.5, 3.0, 4.0), (601, 24011, "20200102", 0.5, 2.5, None, None),
                                        (602, 24012, "20200103", None, None, None, None)]


def test_consolidated_tables_may_differ_in_columns_and_come_in_groups(spark, tmp_path, monkeypatch):
    """Three small tables made up for this test, added one at a time, twice."""
    from raintrace.plans import landing

    monkeypatch.setattr(landing, "TABLES_TOGETHER", 1)
    spark.sql(f"CREATE DATABASE grouped_slices LOCATION '{tmp_path}/db'")
    try:
        for name, columns in {"s_soil": "1 n, 'a' t", "s_water": "2L n", "s_air": "'c' t, 3 n"}.items():
            spark.sql(f"SELECT {columns}").write.saveAsTable(f"grouped_slices.{name}")
        for _ in range(2):
            out = landing.consolidate_tables(spark, "grouped_slices", "s_", "s_all")
            assert sorted(map(tuple, out.select("table_name", "medium", "n", "t").collect())) == [
                ("s_air", "air", 3, "c"), ("s_soil", "soil", 1, "a"), ("s_water", "water", 2, None)]
    finally:
        spark.sql("DROP DATABASE grouped_slices CASCADE")
