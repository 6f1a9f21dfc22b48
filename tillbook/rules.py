"""Business rules for row validation and currency conversion."""

from dataclasses import dataclass, field
from decimal import Decimal

from tillbook.functions.dates import DATE_FORMATS
from tillbook.functions.money import FIXED_RATES, Rates
from tillbook.sources.csv_exports import CsvOptions


@dataclass(frozen=True)
class Rules:
    """Settings for parsing and validating raw orders and payments.

    Attributes:
        rates: USD per unit of each accepted currency. Any other currency is invalid.
        date_forms: Accepted order date formats, in order of precedence.
        csv: Options for parsing CSV feeds into records.
    """

    rates: Rates = field(default_factory=lambda: FIXED_RATES)
    date_forms: tuple[str, ...] = DATE_FORMATS
    csv: CsvOptions = CsvOptions()

    def __post_init__(self) -> None:
        if not self.rates or not self.date_forms:
            raise ValueError("at least one currency and one date form must be accepted")
        for code, rate in self.rates.items():
            if code != code.strip().upper():
                raise ValueError(
                    f"currency {code!r} must be trimmed and uppercase to match"
                )
            usd = Decimal(str(rate))
            if not (usd.is_finite() and 0 < usd < 10**6 and usd == round(usd, 6)):
                raise ValueError(
                    f"the rate of {code} must be positive, with at most six places"
                )


STANDARD_RULES = Rules()
