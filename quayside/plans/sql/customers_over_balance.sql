select external_id__c, email, balance__c
from crm_outbox
where lifecyclestage = :stage and balance__c >= :min_balance
