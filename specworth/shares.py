"""Allocation of a laptop's price across its components."""

from __future__ import annotations

from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from specworth.schema import COMPONENTS, OVERHEAD


@dataclass(frozen=True)
class Shares:
    """Each component's share of the price as an integer percentage; the remainder is overhead."""

    inches: int = 15
    screen_resolution: int = 10
    cpu: int = 20
    ram: int = 10
    memory: int = 10
    gpu: int = 15
    op_sys: int = 5

    def __post_init__(self) -> None:
        for component, percent in zip(COMPONENTS, astuple(self)):
            if not isinstance(percent, int) or percent < 0:
                raise ValueError(
                    f"{component} needs a whole share of 0 or more, not {percent!r}"
                )
        if self.overhead < 0:
            raise ValueError(
                f"the shares add up to {100 - self.overhead}%, more than 100%"
            )

    @classmethod
    def parse(cls, text: str) -> Shares:
        """Parse shares in the form ``cpu=25,gpu=10``; omitted components keep their defaults."""
        overrides = {}
        for setting in text.split(","):
            component, _, percent = (part.strip() for part in setting.partition("="))
            if component not in COMPONENTS:
                raise ValueError(f"{component!r} is none of {', '.join(COMPONENTS)}")
            overrides[component] = int(percent)
        return cls(**overrides)

    @property
    def overhead(self) -> int:
        """The remaining percentage, attributed to brand value, design and build quality."""
        return 100 - sum(astuple(self))

    def percent(self) -> Column:
        """Map the ``component`` column to its percentage; ``company`` uses the overhead share."""
        shares = {**asdict(self), OVERHEAD: self.overhead, "company": self.overhead}
        cases = (
            f"WHEN '{component}' THEN {percent}"
            for component, percent in shares.items()
        )
        return expr(f"CASE component {' '.join(cases)} END")


DEFAULT_SHARES = Shares()
