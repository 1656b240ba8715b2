"""The shop's seven tables: their names, delimiters, cleaning recipes and the joins of the wide table."""

from __future__ import annotations

from dataclasses import dataclass

from lakeprep.functions.text import normalize_email, title_case, upper_case, upper_trim
from lakeprep.plans.recipes import (
    Apply,
    DatesFromEpoch,
    Distinct,
    Drop,
    DropSparse,
    Recipe,
    Rename,
)

CARTS = "shop_carrito"
CART_LINES = "shop_carrito_items"
CART_EVENTS = "shop_carrito_eventos"
CUSTOMERS = "shop_clientes"
ARTICLES = "articulos"
CAMPAIGNS = "campanias_gp"
PAYMENT_METHODS = "shop_formapago"
ORDER_STATUSES = "shop_carrito_estados"
PAYMENT_STATUSES = "shop_carrito_estados_pago"

TABLES = (CARTS, CUSTOMERS, ARTICLES, CAMPAIGNS, PAYMENT_METHODS, ORDER_STATUSES, PAYMENT_STATUSES)
DIMENSIONS = (CUSTOMERS, CAMPAIGNS, ARTICLES, PAYMENT_METHODS, ORDER_STATUSES, PAYMENT_STATUSES)
LOOKUPS = (CAMPAIGNS, PAYMENT_METHODS, ORDER_STATUSES, PAYMENT_STATUSES)

# The source system exports products and campaigns with ',' and every other table with ';'.
ORIGIN_DELIMITERS = {
    CARTS: ";",
    CUSTOMERS: ";",
    ARTICLES: ",",
    CAMPAIGNS: ",",
    PAYMENT_METHODS: ";",
    ORDER_STATUSES: ";",
    PAYMENT_STATUSES: ";",
}

# Cart columns not used in analysis, dropped before de-duplication (56 names; absent ones are
# ignored). Card, phone, address and comment columns are among them, so they never reach the
# trusted layer.
CART_DROP = (
    "ano", "asiento_refacturacion", "campania", "comentarios", "comentarios_internos",
    "corte_generado", "corte_generado_fecha", "costo_logistica", "cp", "direccion", "donacion",
    "dpto", "entrecalles", "epack", "estado_fecha", "estado_logistico", "export_bi",
    "export_hermes", "fecha", "fecha_ano", "fecha_anulado", "fecha_aprobacion_bo", "fecha_dia",
    "fecha_entrega", "fecha_fin_tratamiento", "fecha_hora", "fecha_mes", "fecha_pago_pf",
    "franja_horaria", "hermes", "id_campania_recalc", "id_oca", "id_pais_negocio", "inbound",
    "indice_hermes", "localidad", "mail_ap_bo", "mail_fc_env", "nota_credito", "nro_guia",
    "numero", "pae_final", "piso", "recompra_empresa", "sms_enviado", "status_tango",
    "t_entrega", "tarjeta_aprobacion", "tarjeta_codigo", "tarjeta_numero", "tarjeta_pagos",
    "tarjeta_titular", "tarjeta_vencimiento", "telefono", "telefono_alternativo", "wp_notific",
)

# Product catalogue columns not used in analysis (18 names).
ARTICLE_DROP = (
    "aviso_reposicion", "costo_envio", "descripcion", "email_fc", "export_bi", "id_articulo_n",
    "id_cobranza", "id_linea_producto", "id_negocio", "id_subnegocio", "imagen1", "opciones",
    "pago_facil", "parent_articulo", "regalia", "sku", "tiempo_reposicion", "URL",
)

# Customer address, geo, flag and sign-up columns not used in analysis (15 names). The source's
# ``provincia`` is a legacy code; the customer's province is in ``localidad``.
CUSTOMER_DROP = (
    "cp", "crated", "created", "direccion", "entrecalles", "export_hermes", "id_fidelidad",
    "id_localidad", "id_pais", "latitud", "longitud", "no_email", "numero", "provincia",
    "telefono_laboral",
)

# Campaign bookkeeping columns (5 names).
CAMPAIGN_DROP = ("created", "dbsize", "estado", "idbase", "updated")

# Payment-method configuration columns (11 names).
PAYMENT_METHOD_DROP = (
    "asiento_tango", "cuotas", "descripcion", "estado", "id_gc", "image", "limitar_digitos",
    "metodo", "n_estable_gc", "n_estable_pn", "recuperable",
)

# Cart columns the wide table and the reports rely on; the sparse step never removes them.
CART_PROTECTED = (
    "id", "id_cliente", "id_campania", "id_articulo_ppal", "id_fpago", "estado", "estado_pago",
    "monto", "monto_DLS", "cantidad", "fecha_unix", "provincia", "courier", "email",
)
CUSTOMER_PROTECTED = ("id", "nombre", "apellido", "email", "sexo", "localidad")

# Label column of each lookup table, protected with its id.
LOOKUP_LABELS = {
    CAMPAIGNS: "campania",
    PAYMENT_METHODS: "formapago",
    ORDER_STATUSES: "estado",
    PAYMENT_STATUSES: "estado",
}

SPARSE_THRESHOLD = 70.0

CART_NORMALISE = (
    DatesFromEpoch("fecha"),
    Rename({"fecha_unix": "fecha"}),
    Apply(("provincia", "courier"), upper_trim),
    Apply(("email",), normalize_email),
)


def cart_recipe(keep: tuple[str, ...] = (), sparse_threshold: float | None = SPARSE_THRESHOLD) -> Recipe:
    """How carts are cleaned; ``keep`` names columns to take off the drop list.

    Kept columns are never dropped as sparse. With ``sparse_threshold=None`` no column is.
    """
    kept = {c.lower() for c in keep}
    drop = Drop(tuple(c for c in CART_DROP if c.lower() not in kept))
    sparse = () if sparse_threshold is None else (DropSparse(sparse_threshold, (*CART_PROTECTED, *keep)),)
    # The export's own text of the creation time, if kept, would clash with the renamed epoch column.
    if "fecha" in kept:
        raise ValueError("fecha is the cleaned name of fecha_unix; the export's own column can't be kept")
    return Recipe(CARTS, (drop, Distinct(materialize=True), *sparse, *CART_NORMALISE))


RECIPES: dict[str, Recipe] = {
    CARTS: cart_recipe(),
    CUSTOMERS: Recipe(
        CUSTOMERS,
        (
            DropSparse(SPARSE_THRESHOLD, CUSTOMER_PROTECTED),
            Distinct(),
            Drop(CUSTOMER_DROP),
            Rename({"localidad": "provincia"}),
            Apply(("nombre", "apellido"), title_case),
            Apply(("provincia",), upper_case),
            Apply(("email",), normalize_email),
        ),
    ),
    ARTICLES: Recipe(ARTICLES, (DropSparse(SPARSE_THRESHOLD, ("id",)), Distinct(), Drop(ARTICLE_DROP))),
    CAMPAIGNS: Recipe(
        CAMPAIGNS,
        (Distinct(), DropSparse(SPARSE_THRESHOLD, ("id", LOOKUP_LABELS[CAMPAIGNS])), Drop(CAMPAIGN_DROP)),
    ),
    PAYMENT_METHODS: Recipe(
        PAYMENT_METHODS,
        (
            Distinct(),
            DropSparse(SPARSE_THRESHOLD, ("id", LOOKUP_LABELS[PAYMENT_METHODS])),
            Drop(PAYMENT_METHOD_DROP),
        ),
    ),
    ORDER_STATUSES: Recipe(
        ORDER_STATUSES, (Distinct(), DropSparse(SPARSE_THRESHOLD, ("id", LOOKUP_LABELS[ORDER_STATUSES])))
    ),
    PAYMENT_STATUSES: Recipe(
        PAYMENT_STATUSES, (Distinct(), DropSparse(SPARSE_THRESHOLD, ("id", LOOKUP_LABELS[PAYMENT_STATUSES])))
    ),
}

# Cart columns after cleaning when no sparse pruning applies (the streaming path uses a fixed
# list): the protected columns plus the payment date.
CART_STREAM_COLUMNS = (
    "id", "id_cliente", "id_campania", "id_articulo_ppal", "id_fpago", "estado", "estado_pago",
    "monto", "monto_DLS", "cantidad", "fecha_unix", "fecha_pago", "provincia", "courier", "email",
)


@dataclass(frozen=True)
class JoinSpec:
    dimension: str
    foreign_key: str
    suffix: str
    merge: tuple[str, ...] = ()


# The wide table joins the dimensions in this order; the order decides which names collide.
WIDE_JOINS = (
    JoinSpec(CUSTOMERS, "id_cliente", "_ShCli", merge=("email", "provincia")),
    JoinSpec(CAMPAIGNS, "id_campania", "_ShCam"),
    JoinSpec(ARTICLES, "id_articulo_ppal", "_ShArt"),
    JoinSpec(PAYMENT_METHODS, "id_fpago", "_ShFp"),
    JoinSpec(ORDER_STATUSES, "estado", "_ShEst"),
    JoinSpec(PAYMENT_STATUSES, "estado_pago", "_ShEstp"),
)

PAID_LABEL = "Pago"
PAYMENT_STATUS_LABEL = "estado_ShEstp"
