"""Input tables, folder readers, request intake, batch cutting and a user-defined source."""
