"""Build prompts for the language model. Both the prompts and the requested answers are in Portuguese."""

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    sort_array,
    struct,
    when,
)

from carimbo.answers import vocabulary as words
from carimbo.answers.feedback import has_cause_suggestion, has_correction_suggestion
from carimbo.answers.resolution import AnswerSources
from carimbo.functions.text import format_value
from carimbo.sources.publishing import OutputFolder

NUM_GENERATION_EXAMPLES = 30
NUM_REFINED_EXAMPLES = 10
NUM_STYLE_EXAMPLES = 10

# Template placeholders in braces are replaced with the value of the named column.
_SOLVED_EXAMPLE_TEMPLATE = """\
[caso resolvido] erro {id_error}: {description} (regra {id_regra})
Por que ocorre: {causa_raiz}
Como resolver: {correcao}

"""

_REFINED_EXAMPLE_TEMPLATE = """\
[caso revisado por analistas] erro {id_error}: {description}
Por que ocorre: {causa_raiz}
Como resolver: {correcao}

"""

_GENERATION_TEMPLATE = f"""\
Sua tarefa é explicar um erro de validação de documento fiscal eletrônico à equipe tributária.
Os casos abaixo mostram o nível de detalhe esperado; os revisados por analistas têm mais peso.

{{solved.text}}{{revised.text}}\
[caso a explicar] erro {{id_error}}: {{description}} (regra {{id_regra}})

Por analogia, decida se o problema vem da carga dos dados, de um cálculo ou de um parâmetro tributário.
Escreva somente estas três partes, nesta ordem:
{words.CAUSE_MARKER} a origem mais provável, em até três frases
{words.CORRECTION_MARKER} os passos da solução, numerados
{words.CONFIDENCE_MARKER} uma só palavra, ALTA, MEDIA ou BAIXA
"""

_STYLE_EXAMPLE_TEMPLATE = """\
[modelo de redação] {description}
Por que ocorre: {causa_raiz}
Como resolver: {correcao}

"""

_CAUSE_FEEDBACK_TEMPLATE = """\
{usuario} discorda da causa e propõe: {sugestao_causa_raiz}
Reescreva a causa a partir dessa proposta, em até três frases.

"""

_CORRECTION_FEEDBACK_TEMPLATE = """\
{usuario} discorda da solução e propõe: {sugestao_correcao}
Reescreva a solução a partir dessa proposta, em passos numerados.

"""

_REFINEMENT_TEMPLATE = f"""\
Sua tarefa é melhorar a explicação de um erro de documento fiscal eletrônico, contestada por quem a avaliou.

{{style.text}}\
[explicação contestada] erro {{id_error}}: {{inconsistencia}}
Por que ocorre: {{causa_raiz_gerada}}
Como resolver: {{correcao_gerada}}

{{objections}}\
Escreva somente estas duas partes, nesta ordem:
{words.REFINED_CAUSE_MARKER} o novo texto da causa
{words.REFINED_CORRECTION_MARKER} o novo texto da solução
"""


def build_generation_prompts(sources: AnswerSources) -> DataFrame:
    """Build one ``prompt`` per unresolved catalog row, with the row numbers of its few-shot examples."""
    examples = {
        "solved": _render_examples(
            sources.knowledge_base, NUM_GENERATION_EXAMPLES, _SOLVED_EXAMPLE_TEMPLATE
        ),
        "revised": _render_examples(
            sources.refined, NUM_REFINED_EXAMPLES, _REFINED_EXAMPLE_TEMPLATE
        ),
    }
    return (
        sources.unresolved()
        .withColumns(examples)
        .select(
            "row_no",
            "id_error",
            col("solved.rows").alias("example_rows"),
            col("revised.rows").alias("refined_rows"),
            _render_template(_GENERATION_TEMPLATE).alias("prompt"),
        )
    )


def build_refinement_prompts(
    open_feedback: DataFrame, knowledge_base: DataFrame
) -> DataFrame:
    """Build one ``prompt`` per open feedback row, requesting rewrites only for fields that have a suggestion."""
    suggestions = concat_ws(
        "",
        when(has_cause_suggestion(), _render_template(_CAUSE_FEEDBACK_TEMPLATE)),
        when(
            has_correction_suggestion(), _render_template(_CORRECTION_FEEDBACK_TEMPLATE)
        ),
    )
    style_examples = _render_examples(
        knowledge_base, NUM_STYLE_EXAMPLES, _STYLE_EXAMPLE_TEMPLATE
    )
    return open_feedback.withColumns(
        {"style": style_examples, "objections": suggestions}
    ).select(
        "id_feedback",
        "id_error",
        has_cause_suggestion().alias("asks_cause"),
        has_correction_suggestion().alias("asks_correction"),
        col("style.rows").alias("example_rows"),
        _render_template(_REFINEMENT_TEMPLATE).alias("prompt"),
    )


def store(prompts: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder with the prompts and read them back. Prompts are large, so this avoids a shuffle."""
    OutputFolder(prompts.sparkSession, path).replace_all(
        prompts.write.option("compression", "zstd").parquet
    )
    return prompts.sparkSession.read.schema(prompts.schema).parquet(path)


def _render_template(template: str) -> Column:
    """Render a template from column values. The result is never null, and braces in values are kept literally."""
    parts = []
    for literal, col_name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if col_name:
            parts.append(format_value(col(col_name)))
    return concat(*parts)


def _render_examples(df: DataFrame, num_examples: int, template: str) -> Column:
    """Render the first ``num_examples`` rows as a scalar struct of ``rows`` and ``text``, computed once per query."""
    examples = sort_array(
        collect_list(struct("row_no", _render_template(template).alias("text")))
    )
    examples_struct = struct(
        array_join(examples["row_no"].cast("array<string>"), ",").alias("rows"),
        array_join(examples["text"], "").alias("text"),
    )
    return df.orderBy("row_no").limit(num_examples).select(examples_struct).scalar()
