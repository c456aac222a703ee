"""Business rules, each implemented as a validation step that can reject pending records."""
