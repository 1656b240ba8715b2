"""Cleaning recipes and the wide table on small made-up shop tables."""

from __future__ import annotations

from lakeprep.plans import reports
from lakeprep.plans.recipes import clean_table
from lakeprep.plans.shop import ARTICLES, CARTS, CUSTOMERS, PAYMENT_METHODS, RECIPES
from lakeprep.plans.wide import ShopLake

CART_SCHEMA = (
    "id long, id_cliente long, id_campania long, id_articulo_ppal long, id_fpago long, estado long, "
    "estado_pago long, monto double, monto_DLS double, cantidad long, fecha_unix long, fecha_pago long, "
    "provincia string, courier string, email string, codigo_cupon string, telefono string, tarjeta_numero string"
)
CUSTOMER_SCHEMA = (
    "id long, nombre string, apellido string, email string, sexo string, localidad string, "
    "provincia string, export_hermes long"
)


def _cart(i, customer, fpago, status, monto, units, phone="p", card=None):
    return (i, customer, 1, 10, fpago, 1, status, monto, monto / 10, units, 86400 * i, 86400 * i + 60,
            " río seco ", " oca ", "Ab@Ex.COM", None, phone, card)


def _lake(spark, carts, customers, payment_methods=None):
    payment_methods = payment_methods or [(1, "Efectivo", None), (2, "Visa", None)]
    tables = {
        CARTS: spark.createDataFrame(carts, CART_SCHEMA),
        CUSTOMERS: spark.createDataFrame(customers, CUSTOMER_SCHEMA),
        ARTICLES: spark.createDataFrame([(10, "mate", 5.0)], "id long, articulo string, precio double"),
        "campanias_gp": spark.createDataFrame([(1, "Verano")], "id long, campania string"),
        PAYMENT_METHODS: spark.createDataFrame(payment_methods, "id long, formapago string, cuotas long"),
        "shop_carrito_estados": spark.createDataFrame([(1, "Nuevo", 1)], "id long, estado string, orden long"),
        "shop_carrito_estados_pago": spark.createDataFrame(
            [(1, "Pago", "ok"), (2, "Pendiente", "wait")], "id long, estado string, descripcion string"
        ),
    }
    return ShopLake(spark, tables.__getitem__)


def test_carts_collapse_copies_that_differ_only_in_dropped_columns(spark):
    carts = spark.createDataFrame([_cart(1, 7, 1, 1, 10.0, 1, phone="a"), _cart(1, 7, 1, 1, 10.0, 1, phone="b")], CART_SCHEMA)
    cleaned = clean_table(carts, RECIPES[CARTS]).df
    assert cleaned.count() == 1
    row = cleaned.collect()[0]
    assert (row["provincia"], row["courier"], row["email"]) == ("RÍO SECO", "OCA", "Ab@ex.com")
    assert "telefono" not in cleaned.columns and "tarjeta_numero" not in cleaned.columns
    assert "fecha" in cleaned.columns and "fecha_unix" not in cleaned.columns


def test_customers_that_differ_only_in_a_dropped_column_stay_separate(spark):
    customers = spark.createDataFrame(
        [(7, "ana", "paz", "A@B", "F", " sur", "x", 0), (7, "ana", "paz", "A@B", "F", " sur", "x", 1)],
        CUSTOMER_SCHEMA,
    )
    cleaned = clean_table(customers, RECIPES[CUSTOMERS]).df
    assert cleaned.columns == ["id", "nombre", "apellido", "email", "sexo", "provincia"]
    assert [tuple(r) for r in cleaned.collect()] == [(7, "Ana", "Paz", "A@b", "F", " SUR")] * 2


def test_repeated_payment_method_row_does_not_multiply_carts(spark):
    lake = _lake(
        spark,
        [_cart(1, 7, 1, 1, 10.0, 1), _cart(2, 7, 2, 1, 20.0, 1)],
        [(7, "ana", "paz", "a@b", "F", "sur", "x", 0)],
        payment_methods=[(1, "Efectivo", 1), (1, "Efectivo", 1), (2, "Visa", 3)],
    )
    assert lake.wide().count() == 2


def test_wide_table_schema_and_sensitive_columns(spark):
    lake = _lake(spark, [_cart(1, 7, 1, 1, 10.0, 1, card="4111")], [(7, "ana", "paz", "a@b", "F", "sur", "x", 0)])
    wide = lake.wide()
    assert wide.columns == [
        "id", "id_cliente", "id_campania", "id_articulo_ppal", "id_fpago", "estado", "estado_pago", "monto",
        "monto_DLS", "cantidad", "fecha", "fecha_pago", "provincia", "courier", "email", "id_ShCli", "nombre",
        "apellido", "sexo", "id_ShCam", "campania", "id_ShArt", "articulo", "precio", "id_ShFp", "formapago",
        "id_ShEst", "estado_ShEst", "orden", "id_ShEstp", "estado_ShEstp", "descripcion",
    ]
    assert not {"tarjeta_numero", "telefono", "direccion", "comentarios"} & set(wide.columns)


def test_single_purchases_and_customer_totals_rank_differently(spark):
    # Customer 7 buys 60 twice; customer 8 buys 100 once.
    lake = _lake(
        spark,
        [_cart(1, 7, 1, 1, 60.0, 1), _cart(2, 7, 1, 1, 60.0, 1), _cart(3, 8, 1, 1, 100.0, 1), _cart(4, 8, 1, 2, 500.0, 1)],
        [(7, "ana", "paz", "a@b", "F", "sur", "x", 0), (8, "bea", "sol", "b@c", "F", "sur", "x", 0)],
    )
    wide = lake.wide()
    purchases = [(r["rank"], r["monto"]) for r in reports.top_purchases_by_amount(wide).collect()]
    customers = [(r["rank"], r["id_cliente"], r["total"]) for r in reports.top_customers_by_amount(wide).collect()]
    assert purchases == [(1, 100.0), (2, 60.0), (3, 60.0)]
    assert customers == [(1, 7, 120.0), (2, 8, 100.0)]
