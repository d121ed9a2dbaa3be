"""Enums and string constants used in answer files and model replies."""

from enum import StrEnum


class Origin(StrEnum):
    """Values of ``origem`` in an answer file, from the most trusted source to the least."""

    CONSOLIDATED = "CONSOLIDADO"
    REFINED = "REFINADO_FEEDBACK"
    MAPPED = "MAPEADO"
    INFERRED = "INFERIDO"
    FAILED = "ERRO"


class Confidence(StrEnum):
    """Values of ``confianca`` assigned by the pipeline. Model replies may contain other values."""

    VERY_HIGH = "MUITO_ALTA"
    HIGH = "ALTA"
    LOW = "BAIXA"
    FAILED = "ERRO"


class ReplyKind(StrEnum):
    """Type of model request: generate an answer for an error, or refine a rated answer."""

    ANSWER = "answer"
    REFINE = "refine"


# Sentinel values for both text fields of a failed generation and for the ``origem`` of a failed refinement.
GENERATION_FAILED = "ERRO_GERACAO"
REFINEMENT_FAILED = "ERRO_REFINAMENTO"

# Section start markers in a model reply.
CAUSE_MARKER = "CAUSA_RAIZ:"
CORRECTION_MARKER = "CORRECAO:"
CONFIDENCE_MARKER = "CONFIANCA:"
REFINED_CAUSE_MARKER = "CAUSA_RAIZ_REFINADA:"
REFINED_CORRECTION_MARKER = "CORRECAO_REFINADA:"
