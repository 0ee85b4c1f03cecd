"""Logging of job run metrics to the ``sitecat`` logger."""

import logging

logger = logging.getLogger("sitecat")


def log_metrics(subject: str, **figures: object) -> None:
    """Log metrics on one line, and attach ``subject`` and ``figures`` to the log record for handlers."""
    formatted_metrics = ", ".join(f"{name}={value}" for name, value in figures.items())
    logger.info(
        "%s: %s",
        subject,
        formatted_metrics,
        extra={"subject": subject, "figures": figures},
    )
