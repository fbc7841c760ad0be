from schoolmart.cli import main

raise SystemExit(main())
