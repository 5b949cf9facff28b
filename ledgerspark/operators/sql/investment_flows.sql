SELECT * FROM inv_flows
