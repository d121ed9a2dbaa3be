"""The directory layout of a deployment."""

from dataclasses import dataclass

from carimbo.plans.register import DEFAULT_DATABASE


@dataclass(frozen=True)
class Workspace:
    """Job input and output paths. Line item folders and run checkpoints are stored directly under ``root``."""

    root: str
    key_list: str
    state: str
    downloads: str
    landing: str
    events: str
    errors: str
    catalog: str
    knowledge_base: str
    feedback: str
    answers: str
    history: str
    database: str = DEFAULT_DATABASE

    @classmethod
    def under(cls, root: str, **overrides: str) -> "Workspace":
        """Create a workspace with the default layout under ``root``, applying any field overrides."""
        layout = {
            "key_list": "keys/wanted.csv",
            "state": "keys/processed",
            "downloads": "downloads",
            "landing": "landing",
            "events": "events",
            "errors": "errors",
            "catalog": "knowledge/error_catalog.csv",
            "knowledge_base": "knowledge/knowledge_base.csv",
            "feedback": "feedback",
            "answers": "answers",
            "history": "answer_history",
        }
        return cls(
            root,
            **{name: f"{root}/{path}" for name, path in layout.items()} | overrides,
        )
