"""Edge cases end to end: filters, deduplication, quartiles and the yearly view.

The lines below are made up for the test; they exercise every filter boundary.
"""

from pyspark.sql import functions as F

from pricemart.operators import gold, silver, views

HEADER = (
    "id_mutation string, ingest_id string, file_year int, line_no bigint, date_mutation string, "
    "valeur_fonciere string, code_commune string, nom_commune string, code_departement string, "
    "type_local string, surface_reelle_bati string"
)
ING = "2025-01-01T000000Z"
ROWS = [
    ("1", "2024-01-05", "100000", "40001", "Alpha", "40", "Maison", "100"),
    ("2", "2024-01-10", "200000", "40001", "Alpha", "40", "Maison", "100"),
    ("3", "2024-01-15", "300000", "40001", "Alpha", "40", "Maison", "100"),
    ("4", "2024-01-20", "400000", "40001", "Alpha", "40", "Maison", "100"),
    ("5", "2024-01-20", "400000", "40001", "Alpha", "40", "Maison", "100"),
    ("6", "2024-02-03", "500000", "40001", "Alpha", "40", "Maison", "100"),
    ("7", "2024-03-03", "150000", "40001", "Alpha", "40", "Maison", "100"),
    ("8", "2024-01-07", "20000", "40001", "Alpha", "40", "Maison", "100"),
    ("9", "2024-01-08", "2000000", "40001", "Alpha", "40", "Maison", "100"),
    ("10", "2024-01-09", None, "40001", "Alpha", "40", "Maison", "100"),
    ("11", "2024-01-11", "123,45", "40001", "Alpha", "40", "Maison", "100"),
    ("12", "2024-01-12", "90000", "40001", "Alpha", "40", "Maison", "0"),
    ("13", "2024-01-13", "90000", "40001", "Alpha", "40", "Maison", None),
    ("14", "2024-01-14", "NaN", "40001", "Alpha", "40", "Maison", "100"),
    ("15", "2024-06-01", "120000", "40002", "Beta, Plage", "40", "Appartement", "40"),
    ("16", "2024-06-02", "100000", "40002", "Beta, Plage", "40", None, "50"),
    ("17", "2023-12-31", "100000", "40001", "Alpha", "40", "Maison", "100"),
    ("18", "05/01/2024", "100000", "40001", "Alpha", "40", "Maison", "100"),
    ("20", "2024-01-06", "250000", "40001", "Alpha", " 40 ", "Maison", "100"),
]


def _lines(spark):
    rows = [(r[0], ING, 2024, int(r[0]), *r[1:]) for r in ROWS]
    return spark.createDataFrame(rows, HEADER)


def test_layer_counts(spark):
    s = silver.to_silver(_lines(spark))
    assert s.count() == 16
    d = gold.dedup_sales(s)
    assert d.count() == 15
    v = gold.valid_sales(d)
    assert v.count() == 8
    rejects = {r.id_mutation: r.reason for r in silver.silver_rejects(_lines(spark)).collect()}
    assert rejects == {"17": "year_mismatch", "18": "bad_date", "20": "padded_department"}


def test_gold_and_year_view(spark):
    g = gold.silver_to_gold_rows(silver.to_silver(_lines(spark)))
    got = {
        (r.code_commune, r.mois, r.type_local): (r.nb_ventes, r.prix_m2_median, r.prix_m2_p25, r.prix_m2_p75)
        for r in g.collect()
    }
    assert got == {
        ("40001", 1, "Maison"): (4, 2000.0, 1000.0, 3000.0),
        ("40001", 2, "Maison"): (1, 5000.0, 5000.0, 5000.0),
        ("40001", 3, "Maison"): (1, 1500.0, 1500.0, 1500.0),
        ("40002", 6, "Appartement"): (1, 3000.0, 3000.0, 3000.0),
        ("40002", 6, None): (1, 2000.0, 2000.0, 2000.0),
    }
    serving = views.conform_serving(g)
    assert serving.where(F.col("type_local") == "").count() == 1
    year = {(r.code_commune, r.type_local): r for r in views.view_year(views.view_month(serving)).collect()}
    assert len(year) == 3
    alpha = year[("40001", "Maison")]
    # Yearly quantiles are taken over monthly medians, weighted by sales.
    assert (alpha.nb_ventes_year, alpha.prix_m2_median_year, alpha.prix_m2_p25_year, alpha.prix_m2_p75_year) == (
        6,
        2000.0,
        2000.0,
        2000.0,
    )


def test_approx_method_agrees_on_small_groups(spark):
    s = silver.to_silver(_lines(spark))
    exact = sorted(map(tuple, gold.silver_to_gold_rows(s, "exact").collect()), key=str)
    approx = sorted(map(tuple, gold.silver_to_gold_rows(s, "approx").collect()), key=str)
    assert exact == approx
