SELECT message_id, accepted,
       if(accepted, zone_id, NULL) AS zone_id, if(accepted, risk_score, NULL) AS risk_score,
       if(accepted, risk_level, NULL) AS risk_level, if(accepted, reasons, NULL) AS reasons
FROM @assessed_messages
