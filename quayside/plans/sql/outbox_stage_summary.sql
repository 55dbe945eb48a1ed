BEGIN
  CREATE OR REPLACE TEMPORARY VIEW outbox_current AS
    SELECT DISTINCT * FROM crm_outbox;
  CREATE OR REPLACE TEMPORARY VIEW outbox_stage_summary AS
    SELECT lifecyclestage, count(*) AS contacts, count(email) AS with_email, sum(balance__c) AS balance
    FROM outbox_current GROUP BY lifecyclestage;
END
