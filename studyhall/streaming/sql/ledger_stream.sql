${plans/ledger_update}
