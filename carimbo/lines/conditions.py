"""Line item filter predicates shared by the audits and summaries."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from carimbo.documents.layout import INVOICE_MODELS
from carimbo.functions.text import full_match

# NCM (goods classification) code for items that are not goods, such as services.
UNCLASSIFIED_NCM = "00000000"


def is_invoice() -> Column:
    return col("ide_mod").isin(*INVOICE_MODELS)


def is_outbound() -> Column:
    return col("ide_tpnf") == "1"


def is_inbound() -> Column:
    return col("ide_tpnf") == "0"


def has_both_states() -> Column:
    return full_match("emisor_uf", "[A-Z]{2}") & full_match("cliente_uf", "[A-Z]{2}")


def has_ncm() -> Column:
    return full_match("produto_ncm", "[0-9]{8}")


def has_classified_ncm() -> Column:
    return has_ncm() & (col("produto_ncm") != UNCLASSIFIED_NCM)
