"""Tax categories and the status names that reports key on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The tax categories, in the column order of the concentration reports.
CURVE_CATEGORIES = ("IPTU", "ISS", "Taxas", "Multas", "ITBI")
OTHER_CATEGORY = "Outros"

#: Exact status names the reports count (precomposed cedilla, no extra space):
#: in collection, cancelled and paid.
STATUS_IN_COLLECTION = "Cobrança"
STATUS_CANCELLED = "Cancelada"
STATUS_PAID = "Paga"

#: Name given to a debtor without a master record or without a name.
UNKNOWN_DEBTOR_NAME = "Não Identificado"


def tax_category(type_name: Column) -> Column:
    """Category of a debt type name; the first matching rule wins.

    Case is ignored, accents and leading spaces are not: prefix IPTU, prefix
    ISS, contains MULTA, prefix ITBI, contains TAXA, else Outros (null too).
    So 'ISS - Multa' is ISS while 'ITBI - Multa' is Multas.
    """
    lower = F.lower(type_name)
    return (F.when(lower.startswith("iptu"), "IPTU")
            .when(lower.startswith("iss"), "ISS")
            .when(lower.contains("multa"), "Multas")
            .when(lower.startswith("itbi"), "ITBI")
            .when(lower.contains("taxa"), "Taxas")
            .otherwise(OTHER_CATEGORY))
