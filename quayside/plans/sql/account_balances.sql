BEGIN
  -- Every account starts without open invoices.
  CREATE OR REPLACE TEMPORARY VIEW balances_filled AS
    SELECT id AS account_id, currency, credit_balance AS credit FROM billing_accounts;
  -- Open invoices, credit notes included, as of their current versions.
  CREATE OR REPLACE TEMPORARY VIEW balances_updated AS
    SELECT account_id, any_value(currency) AS currency, any_value(credit) AS credit, count(balance) AS open_invoices,
           CAST(coalesce(sum(balance), 0) AS DECIMAL(28,2)) AS open_balance
    FROM balances_filled LEFT JOIN
         (SELECT account_id, balance FROM current_invoices WHERE status = 'Posted' AND balance <> 0) USING (account_id)
    GROUP BY account_id;
  CREATE OR REPLACE TEMPORARY VIEW account_balances AS
    SELECT * FROM balances_updated
    WHERE NOT EXISTS (SELECT 1 FROM billing_accounts WHERE id = account_id AND status = 'Canceled');
END
